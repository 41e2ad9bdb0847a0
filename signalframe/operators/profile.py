"""Profiling a labelled feature table.

Inputs are wide tables: a key, numeric feature columns and a ``label``
column.  Statistics that can be written as ordinary aggregates are computed
in one pass over the wide table (Spark combines them map-side, so the
shuffle carries one partial row per task); the result row is then
unpivoted.  Quantile-based reports go through the long form, grouped by
feature (and class), so each group is reduced on its own task.  The only
joins are against per-feature or per-class statistics, whose size is fixed
by the number of features and classes, never by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.config import FEATURES
from signalframe.operators.quantiles import exact_quantiles
from signalframe.operators.reshape import feature_ordinal, melt


def _stack(wide: DataFrame, cols: Sequence[str], parts: Sequence[str], names: Sequence[str],
           key_name: str = "feature", keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot columns named ``{col}__{part}`` into one row per col."""
    body = ", ".join(
        f"'{c}', " + ", ".join(f"`{c}__{p}`" for p in parts) for c in cols
    )
    out = ", ".join([key_name, *names])
    return wide.selectExpr(*[f"`{k}`" for k in keep],
                           f"stack({len(cols)}, {body}) AS ({out})")


# ---------------------------------------------------------------- classes

def class_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per class and their share of all rows, in percent."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(F.col(label).alias("label"), "count",
                         (F.col("count") * 100.0 / total).alias("percent"))


def class_imbalance(df: DataFrame, label: str = "label", threshold: float = 1.5) -> DataFrame:
    """Largest over smallest class count, and whether it exceeds ``threshold``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("c"))
    out = counts.agg(F.max("c").alias("max_count"), F.min("c").alias("min_count"))
    ratio = F.col("max_count") / F.col("min_count")
    return out.select("max_count", "min_count", ratio.alias("ratio"),
                      (ratio > F.lit(threshold)).alias("imbalanced"))


def distinct_classes(df: DataFrame, label: str = "label") -> DataFrame:
    """Each distinct class, with the number of classes on every row."""
    labels = df.select(F.col(label).alias("label")).distinct()
    return labels.select(
        "label", F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("n_classes"))


# ---------------------------------------------------------------- shape

def overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, table shape and type counts."""
    fields = df.schema.fields
    types = [f.dataType.simpleString() for f in fields]
    same = {t: types.count(t) for t in types}
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                 F.lit(types[i]).alias("data_type"), F.lit(same[types[i]]).alias("n_same_type"))
        for i, f in enumerate(fields)
    ])
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.inline(entries), "n_rows").select(
        "ordinal", "column_name", "data_type", "n_rows",
        F.lit(len(fields)).alias("n_columns"), "n_same_type")


def missing_report(df: DataFrame, numeric_nan: bool = False) -> DataFrame:
    """Missing count and percent for every column that has missing values."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        miss = F.col(c).isNull()
        if numeric_nan and dict(df.dtypes)[c] in ("double", "float"):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f"{c}__n"))
    wide = df.agg(*aggs)
    long = _stack(wide, cols, ["n"], ["n_missing"], key_name="column_name", keep=["__rows"])
    return long.where(F.col("n_missing") > 0).select(
        "column_name", "n_missing",
        (F.col("n_missing") * 100.0 / F.col("__rows")).alias("pct_missing"))


# ---------------------------------------------------------------- statistics

def describe(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    moments = _stack(df.agg(*aggs), cols, ["count", "mean", "std", "min", "max"],
                     ["count", "mean", "std", "min", "max"])
    quart = exact_quantiles(melt(df.select(*cols), [], cols), ["feature"], "value",
                            [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    out = moments.join(quart.drop("n"), "feature", "left")
    return out.select("feature", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def class_means(df: DataFrame, label: str = "label", cols: Sequence[str] = FEATURES) -> DataFrame:
    """Per class and feature: number of non-null values and their mean."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean")]
    wide = df.groupBy(F.col(label).alias("label")).agg(*aggs)
    return _stack(wide, cols, ["n", "mean"], ["n_values", "mean"], keep=["label"])


def histogram(df: DataFrame, cols: Sequence[str] = FEATURES, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column, empty bins included.

    A constant column is widened to [v - 0.5, v + 0.5]; the last bin is
    closed so it holds the maximum.
    """
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    bounds = _stack(df.agg(*aggs), cols, ["lo", "hi"], ["lo", "hi"]).where(
        F.col("lo").isNotNull())
    bounds = bounds.select(
        "feature",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    values = melt(df.select(*cols), [], cols).where(F.col("value").isNotNull())
    # bounds has one row per feature, a size fixed by the schema.
    binned = values.join(F.broadcast(bounds), "feature").select(
        "feature",
        F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1,
                F.lit(bins)).alias("bin"))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("feature", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def box_stats(df: DataFrame, label: str = "label", cols: Sequence[str] = FEATURES,
              k: float = 1.5) -> DataFrame:
    """Box-plot numbers per class and feature: quartiles, whiskers, outliers."""
    long = melt(df.select(F.col(label).alias("label"), *cols), ["label"], cols).where(
        F.col("value").isNotNull())
    q = exact_quantiles(long, ["label", "feature"], "value", [0.25, 0.5, 0.75],
                        ["q1", "median", "q3"])
    q = q.select("*", (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lo"),
                 (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("hi"))
    # One row per (class, feature): classes are a closed set, so this side is small.
    joined = long.join(F.broadcast(q.select("label", "feature", "lo", "hi")),
                       ["label", "feature"])
    v = F.col("value")
    whisk = joined.groupBy("label", "feature").agg(
        F.min(F.when(v >= F.col("lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("lo")) | (v > F.col("hi"))).alias("n_outliers"))
    return q.join(whisk, ["label", "feature"]).select(
        "label", "feature", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        "n_outliers")


def iqr_outliers(df: DataFrame, cols: Sequence[str] = FEATURES, k: float = 1.5) -> DataFrame:
    """Per feature: quartiles, fences and values strictly outside them."""
    long = melt(df.select(*cols), [], cols)
    q = exact_quantiles(long, ["feature"], "value", [0.25, 0.75], ["q1", "q3"])
    q = q.select("feature", "q1", "q3",
                 (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
                 (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    fences = names.join(q, "feature", "left")
    v = F.col("value")
    counted = long.where(v.isNotNull()).join(F.broadcast(q), "feature").groupBy("feature").agg(
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("n_out"))
    total = df.select(F.count(F.lit(1))).scalar()
    n_out = F.coalesce(F.col("n_out"), F.lit(0)).cast("long")
    return fences.join(counted, "feature", "left").select(
        "feature", "q1", "q3", "lower_fence", "upper_fence", n_out.alias("n_outliers"),
        F.try_divide(n_out * F.lit(100.0), total).alias("pct_outliers"))


def top_outlier_features(outliers: DataFrame, k: int = 10,
                         cols: Sequence[str] = FEATURES) -> DataFrame:
    """The ``k`` features with most outliers; ties keep column order."""
    w = Window.orderBy(F.desc("n_outliers"), feature_ordinal(F.col("feature"), cols))
    return outliers.select("feature", "n_outliers", "pct_outliers",
                           F.row_number().over(w).alias("rank")).where(
        F.col("rank") <= k).select("rank", "feature", "n_outliers", "pct_outliers")


# ---------------------------------------------------------------- correlation

def correlated_pairs(matrix: DataFrame, threshold: float = 0.8,
                     cols: Sequence[str] = FEATURES) -> DataFrame:
    """Unordered pairs of distinct features with |r| above ``threshold``."""
    oa, ob = feature_ordinal(F.col("feature_a"), cols), feature_ordinal(F.col("feature_b"), cols)
    return matrix.where((oa < ob) & (F.abs("r") > threshold)).select("feature_a", "feature_b", "r")


def first_correlated_pairs(matrix: DataFrame, k: int = 10, threshold: float = 0.8,
                           cols: Sequence[str] = FEATURES) -> DataFrame:
    """First ``k`` directed pairs above ``threshold`` in column order."""
    oa, ob = feature_ordinal(F.col("feature_a"), cols), feature_ordinal(F.col("feature_b"), cols)
    hits = matrix.where((oa != ob) & (F.abs("r") > threshold))
    w = Window.orderBy(oa, ob)
    return hits.select("feature_a", "feature_b", "r", F.row_number().over(w).alias("rank")).where(
        F.col("rank") <= k).select("rank", "feature_a", "feature_b", "r")


def compare_two_classes(df: DataFrame, a: str = "Normal", b: str = "Ball",
                        label: str = "label", cols: Sequence[str] = FEATURES) -> DataFrame:
    """Unscaled means of two classes side by side, with a polar angle per feature."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.when(F.col(label) == a, F.col(c))).alias(f"{c}__a"),
                 F.avg(F.when(F.col(label) == b, F.col(c))).alias(f"{c}__b")]
    wide = df.where(F.col(label).isin(a, b)).agg(*aggs)
    long = _stack(wide, cols, ["a", "b"], ["mean_a", "mean_b"])
    ordinal = feature_ordinal(F.col("feature"), cols)
    return long.select(ordinal.alias("ordinal"), "feature", "mean_a", "mean_b",
                       (ordinal * (2 * math.pi / len(cols))).alias("angle"))


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Rows with the ``n`` smallest keys (a distributed top-k)."""
    return df.orderBy(F.asc(key)).limit(n)


def tail_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Rows with the ``n`` largest keys, in ascending key order."""
    return df.orderBy(F.desc(key)).limit(n).orderBy(F.asc(key))
