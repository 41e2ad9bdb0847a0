"""Exact and approximate quantiles of long (group, value) tables.

Exact quantiles use linear interpolation of the sorted values at 0-based
position q(n-1), as NumPy and pandas do by default.  A group's values are
never gathered in one task.  A fixed-size sketch first brackets each wanted
position between two values.  A second pass counts: values inside a bracket
keep their own count, and all others are only added up between brackets.
What remains to be sorted per group is a few values in ten thousand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative rank error of the sketch that brackets exact quantiles.
SKETCH_ERROR = 1e-4


def exact_quantiles(long_df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row per group: ``n`` non-null values and one column per quantile."""
    gc = list(group_cols)
    v = F.col("__v")
    values = long_df.where(F.col(value_col).isNotNull()).select(*gc, F.col(value_col).alias("__v"))
    # A bracket reaches two errors to each side, so at least one error is left as a margin.
    # Where that margin is below two positions, the bracket is the whole group.
    edges = [min(max(p + d * SKETCH_ERROR, 0.0), 1.0) for p in probs for d in (-2, 2)]
    sketch = values.groupBy(*gc).agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("__min"), F.max(v).alias("__max"),
        F.percentile_approx(v, edges, int(1 / SKETCH_ERROR)).alias("__edges"))
    few = F.col("n") * SKETCH_ERROR < 2
    ends = []
    for i in range(len(probs)):
        ends += [F.when(few, F.col("__min")).otherwise(F.col("__edges")[2 * i]).alias(f"__lo{i}"),
                 F.when(few, F.col("__max")).otherwise(F.col("__edges")[2 * i + 1]).alias(f"__hi{i}")]
    brackets = sketch.select(*[F.col(c).alias(f"__g{i}") for i, c in enumerate(gc)], "n", *ends)
    same_group = [F.col(c).eqNullSafe(F.col(f"__g{i}")) for i, c in enumerate(gc)]
    inside, below = F.lit(False), [F.lit(None).cast("double")] * 2
    for i in range(len(probs)):
        inside = inside | v.between(F.col(f"__lo{i}"), F.col(f"__hi{i}"))
        below.append(F.when(v > F.col(f"__hi{i}"), F.col(f"__hi{i}")))
    # Values between brackets count for the end of the bracket below them, or NULL.
    # The hint matters: a small file of long rows looks smaller than its brackets, and would be
    # broadcast in their place, every value through the driver.
    counts = values.join(F.broadcast(brackets), same_group).select(
        *gc, "n", F.when(inside, v).otherwise(F.greatest(*below)).alias("__v")
    ).groupBy(*gc, "n", "__v").agg(F.count(F.lit(1)).alias("__rows"))
    up_to = Window.partitionBy(*gc).orderBy(F.asc_nulls_first("__v")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("__upto", F.sum("__rows").over(up_to))

    def quantile(p: float):
        position = F.lit(float(p)) * (F.col("n") - 1)
        low = F.min(F.when(F.col("__upto") > F.floor(position), v))
        high = F.min(F.when(F.col("__upto") > F.ceil(position), v))
        part = position - F.floor(position)
        return F.when(low == high, low).otherwise(low * (1 - part) + high * part)

    return ranked.groupBy(*gc, "n").agg(
        *[quantile(p).alias(name) for p, name in zip(probs, names)])


def approx_quantiles(long_df: DataFrame, group_cols: Sequence[str], value_col: str,
                     probs: Sequence[float], names: Sequence[str],
                     relative_error: float) -> DataFrame:
    """One row per group with an exact count and Greenwald-Khanna quantiles.

    Each returned quantile is an observed value whose rank is within
    ``relative_error * n`` of the requested rank; memory per group is
    O(1 / relative_error), so this scales to groups of any size.
    """
    gc = list(group_cols)
    accuracy = max(1, int(round(1.0 / relative_error)))
    vals = long_df.where(F.col(value_col).isNotNull())
    q = F.percentile_approx(F.col(value_col), [float(p) for p in probs], accuracy)
    agg = vals.groupBy(*gc).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(*gc, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])
