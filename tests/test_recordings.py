"""Frames, spectra and feature drift against numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe.operators import drift, signals
from signalframe.operators.recordings import recording_frames, vibration_indicators

CATALOGUE = "file_id long, file_name string, sample_rate_hz int, var_names array<string>"
SAMPLES = "source_file string, var_name string, sample_idx long, value double"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up recordings: two long signals, a constant one, one of zeros and a short one."""
    gen = np.random.default_rng(1)
    signals = {"IR_a.mat": gen.normal(0, 1, 2600), "B0_b.mat": np.sin(np.arange(1024) * 2 * np.pi * 37 / 1024) + 3,
               "OR_c.mat": np.full(1024, 2.5), "Normal_d.mat": np.zeros(1024), "B0_short.mat": np.arange(5.0)}
    a = signals["IR_a.mat"]
    a[[0, 1, 5, 700, 1023]] = NAN, INF, NAN, -INF, NAN
    a[1030:1300] = NAN
    rows = [(name, "DE", i, None if (name, i) == ("IR_a.mat", 5) else float(v)) for name, x in signals.items() for i, v in enumerate(x)]
    rows += rows[:900] + [("IR_a.mat", "FE", 0, 9.0), ("unknown.mat", "DE", 0, 1.0)]
    catalogue = [(i, name, 12000, ["__header__", "DE"]) for i, name in enumerate(signals)]
    catalogue += [(90, "IR_a.mat", 48000, ["FE"]), (91, "none.mat", None, ["__header__"])]
    catalogue[1] = (1, "B0_b.mat", None, ["DE"])
    df = spark.createDataFrame(rows, SAMPLES).repartition(5)
    return signals, spark.createDataFrame(catalogue, CATALOGUE), df


def filled(x):
    x = np.where(np.isfinite(x), x, NAN)
    at = np.arange(len(x))
    good = np.isfinite(x)
    return np.interp(at, at[good], x[good])


def windows(x):
    parts = [x[i:i + 1024] for i in range(0, len(x) - 1023, 1024)]
    return [filled(p) for p in parts if np.isfinite(p).any()]


def test_frames_fill_gaps_on_a_straight_line(tables):
    signals, recordings, samples = tables
    got = {(r.source_file, r.frame_idx): r for r in recording_frames(recordings, samples).collect()}
    want = {(name, i): w for name, x in signals.items() for i, w in enumerate(windows(x))}
    assert set(got) == set(want) and len(got) == 5
    for key, frame in want.items():
        assert np.allclose(np.array(got[key].frame), frame.reshape(32, 32), rtol=1e-12)
    assert got["IR_a.mat", 0].label_original == "inner_race"


def test_samples_are_grouped_into_windows_without_a_sort(tables):
    plan = recording_frames(*tables[1:])._jdf.queryExecution().executedPlan().toString()
    samples = [line for line in plan.splitlines() if "place#" in line and "Aggregate" in line]
    assert samples and not any("SortAggregate" in line for line in samples)


def test_indicators_match_numpy(tables):
    signals, recordings, samples = tables
    got = {r.file_name: r for r in vibration_indicators(recordings, samples).collect()}
    assert set(got) == set(signals)
    for name, x in signals.items():
        row, v = got[name], x[np.isfinite(x)]
        assert row.peak_to_peak == pytest.approx(v.max() - v.min())
        if v.any():
            rms, mean, peak = np.sqrt((v ** 2).mean()), np.abs(v).mean(), np.abs(v).max()
            assert tuple(row)[2:5] == pytest.approx((peak / rms, rms / mean, peak / mean))
        else:
            assert tuple(row)[2:5] == (None,) * 3
    power = np.mean([np.abs(np.fft.rfft(w))[1:] ** 2 for w in windows(signals["IR_a.mat"])], axis=0)
    f = np.arange(1, 513) * 12000 / 1024
    assert tuple(got["IR_a.mat"])[5:] == pytest.approx((
        (f * power).sum() / power.sum(), np.sqrt((f ** 2 * power).sum() / power.sum()), f[power.argmax()]))
    for name in ("B0_b.mat", "OR_c.mat", "Normal_d.mat", "B0_short.mat"):  # no rate, constant or too short
        assert tuple(got[name])[5:] == (None,) * 3


@pytest.mark.parametrize("slices", [200, 3])
def test_shift_is_the_largest_distance(spark, monkeypatch, slices):
    monkeypatch.setattr(drift, "SLICES", slices)
    gen = np.random.default_rng(2)
    base = {"a": gen.integers(0, 9, 200).astype(float), "b": gen.normal(0, 1, 150), "c": np.array([1.0, 2.0])}
    groups = {(1, "a"): base["a"], (2, "a"): base["a"][:50] + 3, (1, "b"): gen.normal(0.5, 1, 90),
              (2, "b"): np.array([99.0]), (1, "c"): np.array([1.0, 1.0, 2.0]), (1, "d"): np.array([5.0])}
    values = spark.createDataFrame([(g, f, float(v)) for (g, f), x in groups.items() for v in x],
                                   "g long, feature string, value double")
    known = spark.createDataFrame([(f, float(v)) for f, x in base.items() for v in x],
                                  "feature string, value double")
    got = {(r.g, r.feature): r for r in drift.distribution_shift(values, known, "g").collect()}
    assert set(got) == set(groups)
    for (g, f), x in groups.items():
        row = got[g, f]
        assert (row.n, row.mean, row.n_reference) == (len(x), pytest.approx(x.mean()), len(base.get(f, [])))
        if f not in base:
            assert row.shift is None and row.reference_mean is None
            continue
        at = np.concatenate([x, base[f]])
        share = lambda v: (v[:, None] <= at).mean(axis=0)
        assert row.shift == pytest.approx(np.abs(share(x) - share(base[f])).max(), abs=1e-12)
    assert got[1, "a"].shift == 0 and got[2, "b"].shift == 1


def test_longer_sample_tables_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(signals, "SAMPLES_PER_TASK", 100)
    samples = spark.range(5000).selectExpr("'a.mat' AS source_file", "'x' AS var_name", "id AS sample_idx",
                                           "CAST(id AS DOUBLE) AS value")
    held = signals.distinct_samples(samples.union(samples)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 5000 and max(r["count"] for r in held) < 200
