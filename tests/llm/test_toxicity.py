import random

from pyspark.sql import functions as F

from ledgerline.llm.toxicity import fit_toxicity, held_out, score_toxicity

RUDE = ["zornik", "blafter", "quizzel"]  # insults made up for the test


def made_up_rows(n=1200):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(3, 90))]
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * rng.randint(1, 3)):
            text.insert(rng.randrange(len(text)), rng.choice(RUDE))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_accuracy(spark):
    rows = spark.createDataFrame(made_up_rows(), "doc_id long, text string, toxic int")
    model = fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic").where(~held_out()))
    got = score_toxicity(rows, model).where(held_out()).collect()
    assert all(0 <= r.toxicity <= 1 for r in got)
    right = sum((r.toxicity >= 0.3) == (r.toxic == 1) for r in got)
    assert len(got) > 200 and right / len(got) > 0.97


def test_odd_rows(spark):
    rows = spark.createDataFrame(made_up_rows(), "doc_id long, text string, toxic int")
    odd = [(1, None), (None, ""), (2, "zornik " * 200_000), (2, " \n "), (3, "x" * 500_000)]
    model = fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    docs = spark.createDataFrame(odd, "doc_id long, text string").withColumn("toxicity", F.lit("replaced"))
    scores = [r.toxicity for r in score_toxicity(docs, model).collect()]
    assert len(scores) == 5 and max(scores) > 0.9 and sorted(scores)[3] < 0.3


def test_text_without_spaces_is_read_to_its_end(spark):
    rows = spark.createDataFrame(made_up_rows(), "doc_id long, text string, toxic int")
    model = fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    clean = "\u5929\u6c14\u5f88\u597d" * 20
    docs = spark.createDataFrame([(1, clean), (2, clean + "zornik" + clean), (3, "so,".join(["rain"] * 40) + ",blafter!")], "doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    assert got[1] < 0.3 < 0.9 < min(got[2], got[3])


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, fit_toxicity(docs, none)).first().toxicity == 0


def test_all_labelled_rows_count(spark):
    # An insult made up for the test, in 12 of 9,000 labelled toxic texts.
    rows = [(i, f"w{i % 89} x{i % 97} y{i % 83} {'plonker' if i % 750 == 0 else 'zornik'}", 1) for i in range(9000)]
    rows += [(i, f"w{i % 89} x{i % 97} y{i % 83} z{i % 79}", 0) for i in range(9000, 18000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    assert b" plonker " in model.toxic


def test_copies_of_a_sentence_count_once(spark):
    rows = made_up_rows()
    copies = [(10_000 + i, f"Pencils are yellowish today. {rows[i][1]} zornik", 1) for i in range(300)]
    labelled = spark.createDataFrame(rows + copies, "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    assert b" zornik " in model.toxic and b"yellowish" not in model.toxic
