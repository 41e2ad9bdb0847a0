import random

import numpy as np

from signalframe.llm.toxicity import document_toxicity, fit_severity, grade_texts, train_severity

rnd = random.Random(6)
# Made-up words stand for insults.
INSULTS = ["zork", "blit", "grumf"]


def text(severity):
    words = [f"w{rnd.randrange(50)}" for _ in range(rnd.randint(5, 60))]
    words += [rnd.choice(INSULTS) for _ in range(severity * 3)]
    rnd.shuffle(words)
    return " ".join(words)


def test_held_out_texts(spark, make_docs, save_docs):
    levels = [rnd.choice([0, 0, 0, 1, 2, 3]) for _ in range(600)]
    docs = make_docs([text(s) for s in levels] + [None, "", "zork " * 50000])
    labels = spark.createDataFrame(
        [(i, int(s > 0)) for i, s in enumerate(levels[:300])] + [(None, 1), (301, None)],
        "doc_id long, toxic int")
    rows = sorted(document_toxicity(spark, save_docs(documents=docs, labels=labels)).collect())
    assert len(rows) == 603
    held = [(r, s) for r, s in zip(rows[300:], levels[300:])]
    assert np.mean([r.toxic == (s > 0) for r, s in held]) > 0.97
    means = [np.mean([r.severity for r, s in held if s == k]) for k in range(4)]
    assert means == sorted(means) and means[0] < 0.2 and means[3] > 2
    assert not rows[600].toxic and not rows[601].toxic and rows[602].toxic


def test_thresholds_match_the_shares_without_terms():
    grades = np.repeat([0, 1, 2], [50, 30, 20])
    none = np.empty(0, np.int64)
    _, thresholds = fit_severity(none, none, none.astype(float), grades, 0, 3)
    assert np.allclose(1 / (1 + np.exp(-thresholds)), [0.5, 0.8], atol=0.01)


def test_one_kind_of_label_and_empty_tables(spark, make_docs):
    docs = make_docs(["a b", "a b"]).withColumnRenamed("lang", "toxicity")
    for label in (0, 1):
        sample = spark.createDataFrame([("a b", label)], "text string, label int")
        out = grade_texts(docs, train_severity(sample)).collect()
        assert [r.toxicity.toxic for r in out] == [bool(label)] * 2
    model = train_severity(sample.limit(0))
    assert grade_texts(docs.limit(0), model).count() == 0
