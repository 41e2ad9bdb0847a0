"""Profile reports compared with pandas, on a small table with missing cells and labels."""

import math

import numpy as np
import pandas as pd
import pytest

from signalframe.operators import profile
from signalframe.operators.correlation import correlation_matrix
from signalframe.operators.reshape import melt

COLS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def frame():
    draw = np.random.default_rng(5)
    a = draw.normal(size=40)
    df = pd.DataFrame({"id": range(40), "label": ["Normal", "Ball", "IR", None] * 10,
                       "a": a, "b": 0.1 * draw.normal(size=40) - a, "c": draw.normal(size=40)})
    df.loc[[3, 8], "a"] = np.nan
    df.loc[df.label == "IR", "c"] = np.nan
    return df


@pytest.fixture(scope="module")
def table(spark, frame):
    rows = [[None if pd.isna(x) else x for x in row] for row in frame.astype(object).to_numpy().tolist()]
    return spark.createDataFrame(rows, "id long, label string, a double, b double, c double")


def test_melt_keeps_a_row_for_every_cell(table, frame):
    found = {(r.id, r.feature): r.value for r in melt(table, ["id"], COLS).collect()}
    assert len(found) == 120
    for (i, c), value in found.items():
        assert value == frame[c][i] or (value is None and math.isnan(frame[c][i]))


def test_distinct_classes_count_the_missing_label(table):
    rows = profile.distinct_classes(table).collect()
    assert {r.label for r in rows} == {"Normal", "Ball", "IR", None}
    assert {r.n_classes for r in rows} == {4}


def test_overview_and_missing_cells(table, frame):
    rows = profile.overview(table).orderBy("ordinal").collect()
    assert [(r.column_name, r.data_type, r.n_same_type) for r in rows] == [
        ("id", "bigint", 1), ("label", "string", 1), ("a", "double", 3), ("b", "double", 3), ("c", "double", 3)]
    assert {(r.n_rows, r.n_columns) for r in rows} == {(40, 5)}
    missing = frame.isna().sum()
    assert {r.column_name: (r.n_missing, r.pct_missing) for r in profile.missing_report(table).collect()} == {
        c: (n, n * 2.5) for c, n in missing[missing > 0].items()}


def test_class_means(table, frame):
    rows = profile.class_means(table, cols=COLS).collect()
    assert len(rows) == 12
    for r in rows:
        own = frame[frame.label.isna() if r.label is None else frame.label == r.label][r.feature]
        assert r.n_values == own.count()
        assert r["mean"] == pytest.approx(own.mean()) if own.count() else r["mean"] is None


def test_two_classes_side_by_side(table, frame):
    rows = profile.compare_two_classes(table, cols=COLS).orderBy("ordinal").collect()
    means = frame.groupby("label")[COLS].mean()
    assert [r.feature for r in rows] == COLS
    for i, r in enumerate(rows):
        assert (r.mean_a, r.mean_b, r.angle) == pytest.approx(
            (means[r.feature]["Normal"], means[r.feature]["Ball"], 2 * math.pi * i / 3))


def test_correlated_pairs(table, frame):
    matrix = correlation_matrix(table, cols=COLS)
    r = frame[COLS].corr()["a"]["b"]
    assert r < -0.8
    pair, = profile.correlated_pairs(matrix, cols=COLS).collect()
    assert tuple(pair) == ("a", "b", pytest.approx(r))
    both = profile.first_correlated_pairs(matrix, cols=COLS).orderBy("rank").collect()
    assert [tuple(x)[:3] for x in both] == [(1, "a", "b"), (2, "b", "a")]
    assert len(profile.first_correlated_pairs(matrix, k=1, cols=COLS).collect()) == 1


def test_first_and_last_rows(table):
    assert [r.id for r in profile.head_rows(table, "id", 3).collect()] == [0, 1, 2]
    assert [r.id for r in profile.tail_rows(table, "id", 3).collect()] == [37, 38, 39]
