import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from signalframe.operators import metrics, profile
from signalframe.operators.compare import baseline_delta
from signalframe.operators.correlation import correlation_matrix
from signalframe.operators.quantiles import exact_quantiles
from signalframe.operators.signals import ingest, ingest_report
from signalframe.operators.uploads import clean_lines


def _col(spark, values, extra=None):
    rows = [(i, v, (extra[i] if extra else "A")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "row_id long, x double, label string")


def test_describe_and_outliers_example(spark):
    df = _col(spark, [1.0, 2.0, 3.0, 10.0, None])
    d = profile.describe(df, ["x"]).first()
    assert d["count"] == 4 and d["mean"] == pytest.approx(4.0)
    assert d["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (d["p25"], d["p50"], d["p75"]) == pytest.approx((1.75, 2.5, 4.75))
    o = profile.iqr_outliers(df, ["x"]).first()
    assert (o["lower_fence"], o["upper_fence"]) == pytest.approx((-2.75, 9.25))
    assert o["n_outliers"] == 1 and o["pct_outliers"] == pytest.approx(20.0)


def test_histogram_constant_and_edges(spark):
    h = profile.histogram(_col(spark, [3.0, 3.0, 3.0]), ["x"], bins=30).collect()
    assert len(h) == 30 and sum(r["count"] for r in h) == 3
    assert min(r["lower"] for r in h) == pytest.approx(2.5)
    vals = [0.0, 1.0, 2.0, 3.0]
    h = {r["bin"]: r["count"] for r in profile.histogram(_col(spark, vals), ["x"], bins=3).collect()}
    assert h == {1: 1, 2: 1, 3: 2}


def test_box_stats_whiskers(spark):
    df = _col(spark, [1.0, 2.0, 3.0, 10.0])
    b = profile.box_stats(df, "label", ["x"]).first()
    assert (b["q1"], b["median"], b["q3"]) == pytest.approx((1.75, 2.5, 4.75))
    assert b["lower_whisker"] == 1.0 and b["upper_whisker"] == 3.0 and b["n_outliers"] == 1


def test_correlation_pairwise_complete_matches_pandas(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    y = 2 * x + rng.normal(size=200)
    z = rng.normal(size=200)
    c = np.full(200, 5.0)
    pdf = pd.DataFrame({"x": x, "y": y, "z": z, "c": c})
    pdf.loc[::7, "y"] = np.nan
    pdf.loc[::11, "z"] = np.nan
    sdf = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None))
    got = {(r["feature_a"], r["feature_b"]): r for r in correlation_matrix(sdf, ["x", "y", "z", "c"]).collect()}
    want = pdf.corr()
    for a in "xyz":
        for b in "xyz":
            assert got[(a, b)]["r"] == pytest.approx(want.loc[a, b], abs=1e-12)
    assert got[("x", "c")]["r"] is None and got[("c", "c")]["r"] is None
    assert got[("y", "z")]["n_pairs"] == int((pdf.y.notna() & pdf.z.notna()).sum())


def test_metrics_example(spark):
    rows = [("m", a, p) for a, p in zip("AAABBC", "AABBBA")]
    cells = metrics.cell_counts(spark.createDataFrame(rows, "g string, actual string, predicted string"), "g")
    acc = metrics.accuracy(cells).first()
    assert acc["accuracy"] == pytest.approx(4 / 6)
    w = metrics.weighted_metrics(cells).first()
    assert (w["precision"], w["recall"], w["f1"]) == pytest.approx((0.555556, 0.666667, 0.6), abs=1e-6)
    rep = {r["row"]: r for r in metrics.classification_report(cells).collect()}
    assert (rep["B"]["precision"], rep["B"]["recall"], rep["B"]["f1"], rep["B"]["support"]) == \
        pytest.approx((0.666667, 1.0, 0.8, 2), abs=1e-6)
    assert (rep["C"]["precision"], rep["C"]["recall"], rep["C"]["f1"]) == (0.0, 0.0, 0.0)
    assert (rep["macro avg"]["precision"], rep["macro avg"]["recall"], rep["macro avg"]["f1"]) == \
        pytest.approx((0.444444, 0.555556, 0.488889), abs=1e-6)
    cm = metrics.confusion_matrix(cells).collect()
    assert len(cm) == 9 and sum(r["count"] for r in cm) == 6


def test_predicted_but_never_true_class(spark):
    rows = [("m", "A", "A"), ("m", "A", "Z")]
    cells = metrics.cell_counts(spark.createDataFrame(rows, "g string, actual string, predicted string"), "g")
    rep = {r["row"]: r for r in metrics.classification_report(cells).collect()}
    assert rep["Z"]["support"] == 0 and rep["Z"]["recall"] == 0.0


def test_best_model_tie_goes_to_training_order(spark):
    acc = spark.createDataFrame([("svm", 0.9), ("random_forest", 0.9), ("zzz", 0.9)], "g string, accuracy double")
    assert metrics.best_by_accuracy(acc).first()["g"] == "random_forest"


def test_label_domain_code_point_order(spark):
    df = spark.createDataFrame([("b", "B"), ("a", None), ("Ä", "A")], "actual string, predicted string")
    got = [r["label"] for r in metrics.label_domain(df).orderBy("position").collect()]
    assert got == ["A", "B", "a", "b", "Ä"]


def test_baseline_delta_and_missing_baseline(spark):
    rows = [(1, 1.0, "Normal"), (2, 3.0, "Normal"), (3, 10.0, "Ball"), (4, None, "Ball")]
    df = spark.createDataFrame(rows, "row_id long, x double, label string")
    got = {r["label"]: r for r in baseline_delta(df, cols=["x"]).collect()}
    assert got["Normal"]["delta"] == 0.0 and got["Ball"]["delta"] == pytest.approx(8.0)
    strict = {r["label"]: r for r in baseline_delta(df, cols=["x"], complete_rows=True).collect()}
    assert strict["Ball"]["class_mean"] == 10.0
    with pytest.raises(Exception):
        baseline_delta(df.where(F.col("label") != "Normal"), cols=["x"]).collect()


def test_class_imbalance_ties_and_single_class(spark):
    df = spark.createDataFrame([(1, "A"), (2, "B")], "row_id long, label string")
    r = profile.class_imbalance(df).first()
    assert r["ratio"] == 1.0 and r["imbalanced"] is False
    df = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "B"), (5, "B")], "row_id long, label string")
    assert profile.class_imbalance(df).first()["imbalanced"] is False
    df = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "A"), (5, "B")], "row_id long, label string")
    assert profile.class_imbalance(df).first()["imbalanced"] is True


def test_empty_table_profiles(spark):
    df = spark.createDataFrame([], "row_id long, x double, label string")
    assert profile.class_distribution(df).count() == 0
    assert profile.histogram(df, ["x"]).count() == 0
    d = profile.describe(df, ["x"]).first()
    assert d["count"] == 0 and d["mean"] is None


@pytest.mark.parametrize("n", [1, 2, 3, 1_000, 60_000])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    groups = {
        "continuous": rng.normal(size=n), "skewed": np.exp(rng.normal(scale=9, size=n)),
        "constant": np.full(n, 0.1), "repeated": rng.integers(0, 4, n).astype(float),
        "hot": np.where(rng.random(n) < 0.6, 5.0, rng.normal(5, 1e-6, n)),
    }
    table = pd.concat([pd.DataFrame({"g": g, "v": v}) for g, v in groups.items()])
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]
    names = ["q0", "q1", "q25", "q50", "q75", "q100"]
    got = exact_quantiles(spark.createDataFrame(table), ["g"], "v", probs, names).collect()
    assert {r["g"] for r in got} == set(groups)
    for r in got:
        assert r["n"] == n
        np.testing.assert_allclose([r[c] for c in names], np.quantile(groups[r["g"]], probs), rtol=1e-12)


def test_correlation_of_constant_columns_is_null(spark):
    rows = [("a", 0.1, float(i), None if i % 3 else 0.7) for i in range(50)]
    rows += [("b", 0.1 + i, float(i), float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "label string, x double, y double, z double").repartition(3)
    cols = ["x", "y", "z"]
    by_class = {(r["label"], r["feature_a"], r["feature_b"]): r["r"]
                for r in correlation_matrix(df, cols, "label").collect()}
    assert [by_class["a", "x", c] for c in cols] == [None] * 3
    assert by_class["a", "z", "y"] is None and by_class["a", "y", "y"] == pytest.approx(1)
    assert by_class["b", "x", "z"] == pytest.approx(1)
    overall = {(r["feature_a"], r["feature_b"]): r["r"] for r in correlation_matrix(df, cols).collect()}
    expected = df.toPandas()[cols].corr()
    assert all(overall[a, b] == pytest.approx(expected.loc[a, b]) for a in cols for b in cols)


def test_baseline_delta_of_an_empty_table_fails(spark):
    df = spark.createDataFrame([], "label string, x double")
    with pytest.raises(Exception, match="no rows of baseline class"):
        baseline_delta(df, cols=["x"]).collect()


def test_repeated_file_names_add_no_samples(spark):
    recordings = spark.createDataFrame(
        [(1, "Normal_1.mat", ["X097_DE_time"]), (2, "Normal_1.mat", ["X097_DE_time"])],
        "file_id long, file_name string, var_names array<string>")
    samples = spark.createDataFrame(
        [("Normal_1.mat", "X097_DE_time", i, 1.0) for i in (0, 1, 1)],
        "source_file string, var_name string, sample_idx long, value double")
    assert ingest(recordings, samples).count() == 2
    report = ingest_report(recordings, samples).collect()
    assert [(r["n_samples"], r["n_repeated"]) for r in report] == [(2, 1)] * 2


def test_upload_lines_lose_one_carriage_return(spark):
    lines = spark.createDataFrame([(1, 1, "1,2\r\r"), (1, 2, "1,2\r"), (1, 3, "1,2")],
                                  "upload_id long, line_no long, line string")
    got = {r["line_no"]: r["text"] for r in clean_lines(lines).collect()}
    assert got == {1: "1,2\r", 2: "1,2", 3: "1,2"}
