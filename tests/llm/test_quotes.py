from ledgerline.llm.quotes import link_quotes


def test_replies(spark):
    rows = [  # made-up messages
        (1, 0, "a", "Hello  there\nsecond line"), (1, 1, "b", "> hello there\n> second line\n\nFine."), (1, 2, "a", ">> Hello there\n> Fine.\nGood"),
        (1, 3, "c", "> Hello there\nLate"), (1, 4, "c", "> never said\nOdd"), (2, 0, "a", "> Fine.\nx"), (None, 0, None, None), (1, None, "d", "> Fine."),
    ]
    got = {(r.conv_id, r.turn): (r.text, r.reply_to, r.quote_depth) for r in link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {
        (1, 0): ("Hello  there\nsecond line", None, 0), (1, 1): ("Fine.", 0, 1), (1, 2): ("Good", 1, 2), (1, 3): ("Late", 0, 1),
        (1, 4): ("Odd", None, 1), (2, 0): ("x", None, 1), (None, 0): ("", None, 0), (1, None): ("", None, 1),
    }


def test_deeper_quotes_link_too(spark):
    rows = [  # made-up messages
        (1, 0, "a", "First"), (1, 1, "b", "Second"), (1, 2, "c", ">> first\nx"), (1, 3, "c", "> unknown\n> > > First\n>> Second\ny"), (1, 4, "c", ">> First\n>> x\n> Second\nz"),
    ]
    got = {r.turn: (r.text, r.reply_to) for r in link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {0: ("First", None), 1: ("Second", None), 2: ("x", 0), 3: ("y", 1), 4: ("z", 1)}
