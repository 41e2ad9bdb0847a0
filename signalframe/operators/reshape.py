"""Wide <-> long reshaping of feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.config import FEATURES


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str] = FEATURES,
         var: str = "feature", value: str = "value") -> DataFrame:
    """Wide to long: one row per input row and column in ``cols``."""
    return df.unpivot(list(ids), list(cols), var, value)


def feature_ordinal(feature: Column, cols: Sequence[str] = FEATURES) -> Column:
    """0-based position of a feature name in the table's column order."""
    pairs = []
    for i, c in enumerate(cols):
        pairs += [F.lit(c), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), feature)


def pivot_classes(long_df: DataFrame, row: str, col: str, value: str,
                  classes: Sequence[str]) -> DataFrame:
    """Long (row, col, value) to one row per ``row`` with a column per class.

    The class list is given, so Spark does not run an extra job to find the
    pivot values, and every class gets a column even when absent.
    """
    return long_df.groupBy(row).pivot(col, list(classes)).agg(F.first(value))


def numbered(df: DataFrame, groups: Sequence[str], block: Column, order: Sequence[str | Column],
             name: str = "number") -> DataFrame:
    """Number the rows of each group from 0 without gathering a group in one task.

    ``block`` must rise with the order, so that lower blocks hold earlier rows. Rows are counted by
    block and ranked inside their block only.
    """
    keys = [*groups, "__block"]
    rows = df.withColumn("__block", block)
    lower = Window.partitionBy(*groups).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*keys).agg(F.count("*").alias("__n")).select(
        *keys, F.coalesce(F.sum("__n").over(lower), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return rows.withColumn("__place", place).join(before, keys).select(
        *df.columns, (F.col("__before") + F.col("__place")).alias(name))
