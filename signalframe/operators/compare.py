"""Comparing each class with a baseline (healthy) class.

Class means are one grouped aggregation, so the compared table has one row
per (class, feature).  The baseline's mean is attached with a window over
those few rows, which scans the input once; a missing baseline raises
when the result is computed, also where no row is left at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.config import BASELINE_CLASS, FEATURES
from signalframe.operators.profile import class_means


def with_baseline(means: DataFrame, baseline: str, key: str = "feature",
                  label: str = "label", value: str = "class_mean") -> DataFrame:
    """Add ``baseline_mean`` and ``delta`` to a (label, key, value) table.

    The baseline row itself gets delta 0 (NULL stays NULL).  A table without a
    row of the baseline class, an empty one included, raises an error.
    """
    is_base = F.col(label) == F.lit(baseline)
    # One row of bounded size (classes x keys), which exists for an empty table too.
    table = means.agg(F.collect_list(F.struct(*means.columns)).alias("rows"))
    found = F.exists("rows", lambda row: row[label] == F.lit(baseline))
    checked = table.select(F.inline(F.when(found, F.col("rows")).otherwise(
        F.raise_error(F.lit(f"no rows of baseline class '{baseline}'")))))
    base = F.max(F.when(is_base, F.col(value))).over(Window.partitionBy(key))
    out = checked.select("*", base.alias("baseline_mean"))
    delta = F.when(is_base & F.col(value).isNotNull(), F.lit(0.0)).otherwise(
        F.col(value) - F.col("baseline_mean"))
    return out.select("*", delta.alias("delta"))


def baseline_delta(df: DataFrame, baseline: str = BASELINE_CLASS, label: str = "label",
                   cols: Sequence[str] = FEATURES, complete_rows: bool = False) -> DataFrame:
    """Per class and feature: class mean, baseline mean and their difference.

    ``complete_rows`` first drops rows with any missing feature, as the
    strict variant of the report does; otherwise means skip missing values.
    """
    if complete_rows:
        df = df.na.drop(how="any", subset=list(cols))
    means = class_means(df, label, cols).select(
        "label", "feature", F.col("mean").alias("class_mean"))
    return with_baseline(means, baseline).select(
        "label", "feature", "class_mean", "baseline_mean", "delta")
