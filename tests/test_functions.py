import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe.config import FEATURES
from signalframe.functions.frame_stats import with_frame_statistics
from signalframe.functions.labels import (
    exact_label, label_by_rules, label_from_file_name, normalize_label,
)
from signalframe.functions.numbers import cell_status, parse_decimal
from signalframe.functions.requests import check_body


def test_parse_decimal_laws(spark):
    cells = [" 0.5 ", "1.2e-05", "0,5", "NaN", "inf", "n/a", "", None, "+3", "-.25", "1.", "1d",
             "\t7E+2\n", "1e", "--1"]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(
        "c", parse_decimal(F.col("c")).alias("v"), cell_status(F.col("c")).alias("s")).collect()
    got = {r["c"]: (r["v"], r["s"]) for r in rows}
    assert got[" 0.5 "] == (0.5, "ok")
    assert got["1.2e-05"] == (0.000012, "ok")
    assert got["0,5"] == (None, "bad")
    assert got["NaN"] == (None, "bad")
    assert got["inf"] == (None, "bad")
    assert got["n/a"] == (None, "bad")
    assert got[""] == (None, "blank")
    assert got[None] == (None, "null")
    assert got["+3"] == (3.0, "ok")
    assert got["-.25"] == (-0.25, "ok")
    assert got["1."] == (1.0, "ok")
    assert got["1d"] == (None, "bad")
    assert got["\t7E+2\n"] == (700.0, "ok")
    assert got["1e"] == (None, "bad")
    assert got["--1"] == (None, "bad")


def test_label_rules_and_lookup(spark):
    cases = {
        "Normal_0": ("Normal", "Normal", "Normal"),
        "IR_007_3": ("Inner_Race", "Inner_Race", "Inner_Race"),
        "Ball_007_1": ("Ball", "Ball", "Ball"),
        "OR_007_6_2": ("Outer_Race", "Outer_Race", "Outer_Race"),
        "normal_9": (None, "Normal", "Normal"),
        " Normal_3 ": (None, "Normal", "Normal"),
        "NORMAL 1": (None, "Normal", "Normal"),
        "IR_014_1": (None, "Inner_Race", "Inner_Race"),
        "inner": (None, "Inner_Race", "Inner_Race"),
        "B_021": (None, "Ball", "Ball"),
        "OR_021_6_1": (None, "Outer_Race", "Outer_Race"),
        "outer": (None, "Outer_Race", "Outer_Race"),
        "Outer_Race_2": (None, "Outer_Race", "Outer_Race"),
        "B021": (None, "Unknown", "Unknown"),
        "xyz": (None, "Unknown", "Unknown"),
        "": (None, "Unknown", "Unknown"),
        None: (None, "Unknown", "Unknown"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    rows = df.select("raw", exact_label(F.col("raw")).alias("e"), label_by_rules(F.col("raw")).alias("r"),
                     normalize_label(F.col("raw")).alias("n")).collect()
    for r in rows:
        assert (r["e"], r["r"], r["n"]) == cases[r["raw"]], r["raw"]


def test_rules_agree_with_lookup_on_every_code(spark):
    from signalframe.config import label_codes
    codes = label_codes()
    df = spark.createDataFrame([(k,) for k in codes], "raw string")
    for r in df.select("raw", label_by_rules(F.col("raw")).alias("r")).collect():
        assert r["r"] == codes[r["raw"]]


def test_file_name_labels(spark):
    cases = {"B007_1.mat": "ball", "IR014_1.mat": "inner_race", "OR021_6.mat": "outer_race",
             "NORMAL.mat": "outer_race", "Normal_1.mat": "normal", "ir007.mat": "normal",
             "baseline_1.mat": "normal"}
    df = spark.createDataFrame([(k,) for k in cases], "f string")
    for r in df.select("f", label_from_file_name(F.col("f")).alias("l")).collect():
        assert r["l"] == cases[r["f"]]


def _numpy_stats(frame):
    a = np.asarray(frame, dtype=float)
    x = a.ravel()
    m = x.mean()
    m2, m3, m4 = (((x - m) ** k).mean() for k in (2, 3, 4))
    rows, cols = a.mean(axis=1), a.mean(axis=0)
    p25, p75 = np.percentile(x, 25), np.percentile(x, 75)
    return {
        "mean": m, "std": x.std(), "max": x.max(), "min": x.min(), "median": np.median(x),
        "rms": math.sqrt((x * x).mean()),
        "kurtosis": None if m2 == 0 else m4 / m2 ** 2 - 3,
        "skewness": None if m2 == 0 else m3 / m2 ** 1.5,
        "p25": p25, "p75": p75, "iqr": p75 - p25, "energy": (x * x).sum(), "power": (x * x).mean(),
        "spectral_mean": rows.mean(), "spectral_std": rows.std(), "spectral_max": rows.max(),
        "temporal_mean": cols.mean(), "temporal_std": cols.std(), "temporal_max": cols.max(),
    }


def test_frame_statistics_match_numpy(spark):
    rng = np.random.default_rng(7)
    frames = [
        [[1.0, 2.0], [3.0, 10.0]],
        rng.gamma(2.0, size=(32, 32)).tolist(),
        rng.normal(size=(16, 64)).tolist(),
        [[0.1] * 4] * 4,
        [[5.0]],
    ]
    df = spark.createDataFrame(list(enumerate(frames)), "id long, frame array<array<double>>")
    got = {r["id"]: r for r in with_frame_statistics(df).collect()}
    for i, f in enumerate(frames):
        want = _numpy_stats(f)
        for k in FEATURES:
            if want[k] is None:
                assert got[i][k] is None, (i, k)
            else:
                assert got[i][k] == pytest.approx(want[k], rel=1e-9, abs=1e-12), (i, k)


def test_frame_fixture_values(spark):
    df = spark.createDataFrame([(1, [[1.0, 2.0], [3.0, 10.0]])], "id long, frame array<array<double>>")
    r = with_frame_statistics(df).first()
    expected = {"mean": 4, "std": 3.535534, "max": 10, "min": 1, "median": 2.5, "rms": 5.338539,
                "kurtosis": -0.7696, "skewness": 1.018234, "p25": 1.75, "p75": 4.75, "iqr": 3,
                "energy": 114, "power": 28.5, "spectral_mean": 4, "spectral_std": 2.5,
                "spectral_max": 6.5, "temporal_mean": 4, "temporal_std": 2, "temporal_max": 6}
    for k, v in expected.items():
        assert r[k] == pytest.approx(v, abs=1e-6), k


def test_unusable_frames_give_nulls(spark):
    frames = [None, [], [[]], [[1.0, float("nan")]], [[1.0, None]]]
    df = spark.createDataFrame(list(enumerate(frames)), "id long, frame array<array<double>>")
    for r in with_frame_statistics(df).collect():
        assert all(r[k] is None for k in FEATURES), r["id"]


def test_check_body_rules():
    good = '{"features": [' + ", ".join(["0.1"] * 19) + '], "extra": 1}'
    assert check_body(good)[:2] == (19, "ok")
    assert check_body(None)[:2] == (None, "no_body")
    assert check_body("   ")[:2] == (None, "no_body")
    assert check_body('{"features": [0.1, 0.2')[:2] == (None, "bad_json")
    assert check_body("[1, 2]")[:2] == (None, "bad_json")
    assert check_body("{}")[:2] == (None, "no_features")
    assert check_body('{"features": "0.1,0.2"}')[:2] == (None, "not_array")
    assert check_body('{"features": null}')[:2] == (None, "not_array")
    eighteen = '{"features": [' + ", ".join(["0.1"] * 18) + "]}"
    assert check_body(eighteen)[:2] == (18, "wrong_width")
    nan = '{"features": [NaN' + ", 0.1" * 18 + "]}"
    assert check_body(nan)[:2] == (19, "bad_element")
    text = '{"features": ["0.1"' + ", 0.1" * 18 + "]}"
    assert check_body(text)[:2] == (19, "bad_element")
    wrong_and_bad = '{"features": [null' + ", 0.1" * 19 + "]}"
    assert check_body(wrong_and_bad)[:2] == (20, "bad_element")
    assert check_body('{"features": [true' + ", 0.1" * 18 + "]}")[:2] == (19, "bad_element")


def test_very_long_integers_are_bad_elements():
    from signalframe.functions.requests import check_body
    for digits in (401, 5001):
        body = '{"features": [' + ", ".join(["1"] * 18 + ["9" * digits]) + "]}"
        assert check_body(body) == (19, "bad_element", None)
