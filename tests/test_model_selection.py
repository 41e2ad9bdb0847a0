"""Folds, tuning and diagnosis on small made-up feature tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe.config import FEATURES
from signalframe.models.folds import with_folds
from signalframe.plans.model_selection import confirmed_requests, diagnose, tune_forest


@pytest.fixture(scope="module")
def features(spark):
    """Two well separated classes, ten rows for each of 24 files."""
    gen = np.random.default_rng(0)
    rows = [(i, f"file{i // 10}", "Ball" if i // 10 % 2 else "Normal",
             *map(float, gen.normal(i // 10 % 2 * 4, 1, len(FEATURES)))) for i in range(240)]
    schema = "row_id long, source_file string, label string, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_folds_are_even_and_independent_of_row_order(features):
    folds = {r.row_id: (r.label, r.fold) for r in with_folds(features, 5, "row_id").collect()}
    again = {r.row_id: (r.label, r.fold) for r in with_folds(features.repartition(7), 5, "row_id").collect()}
    assert folds == again
    sizes = [list(folds.values()).count((label, k)) for label in ("Ball", "Normal") for k in range(5)]
    assert set(sizes) == {24}


def test_one_setting_is_chosen_and_tested(features):
    split = features.withColumn("split", F.when(F.col("row_id") % 5 == 0, "test").otherwise("train"))
    rows = tune_forest(split, settings=((2, 3), (3, 3)), folds=2)
    assert [r[3] for r in rows].count(True) == 1
    for trees, depth, accuracy, chosen, tested in rows:
        assert accuracy > 0.9 and (tested is None) != chosen
    best = max(r[2] for r in rows)
    assert next(r for r in rows if r[3])[:3] == min(r[:3] for r in rows if r[2] == best)


def test_no_file_is_judged_by_a_model_that_saw_it(features, monkeypatch):
    from signalframe.plans import model_selection as module

    seen, fit = [], module.fit_forest
    monkeypatch.setattr(module, "fit_forest", lambda train: (
        seen.append({r[0] for r in train.select("source_file").distinct().collect()}), fit(train, 3, 3))[1])
    rows = diagnose(features, folds=3).collect()
    assert len(rows) == 24 and all(r.n_frames == 10 and r.predicted == r.label for r in rows)
    left_out = [{f"file{i}" for i in range(24)} - s for s in seen]
    assert len(left_out) == 3 and sum(map(len, left_out)) == 24 == len(set.union(*left_out))
    assert diagnose(features.where("source_file = 'file1'")).count() == 0


def test_confirmed_requests_are_valid_and_inspected(spark):
    # Made-up requests and outcomes.
    body = '{"features": [' + ", ".join(["2.0"] * 19) + "]}"
    requests = spark.createDataFrame([(i, None, None, "gw", b) for i, b in enumerate([body, "{}", body, body])],
                                     "request_id long, sent_at timestamp, received_at timestamp, "
                                     "client_ref string, body string")
    outcomes = spark.createDataFrame([(0, "Ball"), (0, "Ball"), (1, "Ball"), (2, None), (3, "other")],
                                     "request_id long, actual string")
    assert [(r.request_id, r["mean"], r.label) for r in confirmed_requests(requests, outcomes).collect()] == [
        (0, 2.0, "Ball")]
