import random

from pyspark.sql import functions as F

import corpus_pipeline

rnd = random.Random(12)


def prose(n=120):
    return " ".join("".join(rnd.choices("abcdefghijklmno", k=rnd.randint(2, 9))) for _ in range(n))


def test_stages_take_effect(spark, make_docs, save_docs):
    clean, copied, quiz, passage = prose(), prose(), prose(40), prose(90)
    docs = make_docs([
        clean, copied, copied, copied + ".", "too short", None, prose() + " " + quiz,
        prose() + "\n" + passage, passage + "\n" + prose(), (None, clean), (0, clean)])
    # Columns of the documents that are named like those that operators add.
    for name in ("quality", "repeats", "found", "row_number", "row.number", "input"):
        docs = docs.withColumn(name, F.lit("own"))
    items = spark.createDataFrame([("q1", quiz)], "item_id string, text string")
    folder = save_docs(documents=docs, benchmark=items)
    state = {}
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, folder)
        assert rows.columns == docs.columns
        rows = spark.createDataFrame(rows.collect(), docs.schema)
        state[name] = {r.doc_id: r for r in rows.collect()}
    assert set(state["quality_rules"]) == {0, 1, 2, 3, 6, 7, 8, None}
    assert set(state["near_duplicates"]) == {None, 1, 6, 7, 8}
    cut = state["repeated_text"]
    assert cut[None].text == clean and passage[50:] not in cut[7].text and len(cut[7].text) == cut[7].n_chars
    assert set(state["decontamination"]) == {None, 1, 7, 8}
    assert all(r.quality == r["row.number"] == "own" for r in rows.collect())
    result = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in result} == {None, 1, 7, 8} and len(result) == 4


def test_empty_table(spark, make_docs, save_docs):
    items = spark.createDataFrame([("q1", "some words")], "item_id string, text string")
    folder = save_docs(documents=make_docs(["x"]).limit(0), benchmark=items)
    assert corpus_pipeline.run(spark, folder).count() == 0
