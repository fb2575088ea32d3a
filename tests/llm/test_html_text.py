from ledgerline.llm.html_text import extract_text, render


def test_layout():
    html = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body><h1>Head  line</h1>
    <p>One <b>two</b><br>three<p>four<ul><li>a<li>b<ol start=3><li>c</li><li>d</ol></ul>
    <div hidden>no</div><span style="display: none">no</span><script>var x = "</p>";</script>
    <table><tr><th>name<th>n<tr><td>long name<td>1</table><div>x &amp; y</div><pre>a  b
 c</pre>"""
    assert render(html) == "Head line\n\nOne two\nthree\n\nfour\n\n- a\n- b\n 3. c\n 4. d\n\nname       n\nlong name  1\n\nx & y\n\na  b\n c"


def test_broken_markup():
    for html in [None, "", "<", "</p></table></td>", "<td>x<table><td>y", "<li>a", "<div>" * 50_000 + "deep", "<b>" * 3000 + "x", "&#xffffffff; <!-- open", "<ol start=x><li>a</table>"]:
        assert isinstance(render(html), str)
    assert render("<div>" * 50_000 + "deep").endswith("deep")


def test_head_without_end_tag():
    assert render("<head><title>T</title><h1>Head</h1>text") == "Head\n\ntext"
    assert render("<html><head><meta charset=utf-8>\n<style>p{}</style>\ntext <b>bold") == "text bold"
    assert render("<head><title>T</title><noscript><p>no</noscript><link rel=x></head><p>a<head><p>b") == "a\n\nb"


def test_end_tag_far_from_its_start():
    assert render("<div hidden>" + "<font>" * 1000 + "no</div>seen") == "seen"
    assert render("<ul><li>a" + "<b>" * 1000 + "<li>b</ul>") == "- a\n- b"


def test_table(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (2, None, None)], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "a"), (2, "")]
