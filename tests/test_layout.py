"""Profiles of unknown tables against pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from signalframe.operators.layout import label_column, numeric_columns, profile_columns
from signalframe.plans.tables import PROFILED, profile_any_table


def expected(df: pd.DataFrame, numeric: list[str], label: str | None) -> dict:
    out = {}
    for name in df.columns:
        row = {"n_rows": len(df), "n_missing": int(df[name].isna().sum()), "is_label": name == label,
               "is_numeric": name in numeric, **dict.fromkeys(
                   ("mean", "std", "min", "p25", "median", "p75", "max", "n_classes", "imbalance"))}
        if name in numeric:
            v = pd.to_numeric(df[name]).astype(float)
            v = v[np.isfinite(v)]
            if len(v):
                q = np.quantile(v, [0.25, 0.5, 0.75])
                row |= {"mean": v.mean(), "std": v.std() if len(v) > 1 else None, "min": v.min(),
                        "p25": q[0], "median": q[1], "p75": q[2], "max": v.max()}
        if name == label:
            sizes = df[name].value_counts()
            row |= {"n_classes": len(sizes), "imbalance": sizes.max() / sizes.min() if len(sizes) else None}
        out[name] = row
    return out


def same(a, b):
    return a == b or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def compare(rows, want):
    assert {r.column_name for r in rows} == set(want)
    for r in rows:
        for key, value in want[r.column_name].items():
            assert same(r[key], value), (r.column_name, key, r[key], value)


def test_columns_of_an_odd_table(spark):
    rows = [(1, float("nan"), "x", "a", 5), (2, float("inf"), None, "b", None), (2, 1.5, "y", "A", 7),
            (None, -2.0, "y", "a", 7)]
    df = spark.createDataFrame(rows, "Label int, `v.1` double, fault string, class string, V long")
    assert label_column(df.schema) == "Label" and numeric_columns(df.schema) == ["Label", "v.1", "V"]
    got = profile_columns(df.repartition(3)).collect()
    compare(got, expected(df.toPandas(), ["Label", "v.1", "V"], "Label"))


def test_table_without_rows_numbers_or_label(spark):
    rows = profile_columns(spark.createDataFrame([], "a string, b double")).collect()
    assert [(r.n_rows, r.n_missing, r.mean, r.median, r.n_classes) for r in rows] == [(0, 0, None, None, None)] * 2
    assert profile_columns(spark.createDataFrame([("x",)], "class string")).first().n_classes == 1


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_input_tables(spark, data_dir, folder):
    rows = profile_any_table(spark, f"{data_dir}/{folder}").collect()
    assert {r.table_name for r in rows} == set(PROFILED)
    for name in PROFILED:
        table = spark.read.parquet(f"{data_dir}/{folder}/{name}.parquet")
        numeric = numeric_columns(table.schema)
        data = pd.read_parquet(f"{data_dir}/{folder}/{name}.parquet")
        compare([r for r in rows if r.table_name == name], expected(data, numeric, label_column(table.schema)))


def test_values_of_a_small_file_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(1000).selectExpr("id", "id / 7 AS x").write.parquet(f"{tmp_path}/numbers")
    profile_columns(spark.read.parquet(f"{tmp_path}/numbers")).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin" in line and "__g0" in line]
    assert joins and all("BuildRight" in line for line in joins)
