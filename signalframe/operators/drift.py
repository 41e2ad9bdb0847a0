"""How far feature distributions have moved from those of a reference table.

The shift of a feature is the largest distance between two distribution functions (the
Kolmogorov-Smirnov statistic), computed exactly. That takes running counts over sorted values. To keep
a feature from ending up in one task, its range is cut into slices of about equal size by
approximate quantiles; counts run inside a slice and start from the totals of the slices below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalframe.session import checkpoint_dir

SLICES = 200


def _running(count: str, total: str, *group: str) -> Column:
    """Sum of ``count`` up to each value: within its slice, on top of the slices below."""
    inside = Window.partitionBy("feature", "slice", *group).orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return F.sum(count).over(inside) + F.col(total)


def _below(counts: DataFrame, count: str, total: str, *group: str) -> DataFrame:
    """Sum of ``count`` over all lower slices; one row per slice."""
    earlier = Window.partitionBy("feature", *group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return counts.groupBy("feature", "slice", *group).agg(F.sum(count).alias("n")).select(
        "feature", "slice", *group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(total))


def distribution_shift(values: DataFrame, reference: DataFrame, group: str) -> DataFrame:
    """Compare ``values(group, feature, value)`` with ``reference(feature, value)``.

    Returns, for each group and feature: n, mean, n_reference, reference_mean and shift, which
    is 0 for equal distributions and 1 for ranges that don't overlap. Without reference values
    the last two are null. Values must not be null.
    """
    checkpoint_dir(values.sparkSession)
    # One row per distinct value; the groups that hold it are few. All that follows reads this table.
    counts = (
        values.select(group, "feature", "value", F.lit(0).alias("known"))
        .unionByName(reference.select("feature", "value", F.lit(1).alias("known")), allowMissingColumns=True)
        .groupBy("feature", "value", "known", group).agg(F.count("*").alias("n"))
        .groupBy("feature", "value").agg(
            F.sum(F.col("n") * F.col("known")).alias("n_reference"),
            F.collect_list(F.when(F.col("known") == 0, F.struct(group, "n"))).alias("groups"))
        .checkpoint()
    )
    places = [i / SLICES for i in range(1, SLICES)]
    edges = counts.groupBy("feature").agg(F.percentile_approx("value", places, 10 * SLICES).alias("edges"))
    points = counts.join(F.broadcast(edges), "feature").select(
        "feature", "value", "groups", "n_reference", F.expr("size(filter(edges, e -> e < value))").alias("slice"))
    ranked = points.join(_below(points, "n_reference", "reference_below"), ["feature", "slice"]).withColumn(
        "reference_upto", _running("n_reference", "reference_below"))
    # The distance is largest at one of the group's own values, or just below it.
    at_own = ranked.select("feature", "slice", "value", "n_reference", "reference_upto", F.inline("groups"))
    weighted = lambda n: (F.sum(F.col(n) * F.col("value")) / F.sum(n))
    totals = counts.select("feature", "value", F.inline("groups")).groupBy(group, "feature").agg(
        F.sum("n").alias("n_all"), weighted("n").alias("mean"))
    base = counts.where("n_reference > 0").groupBy("feature").agg(
        F.sum("n_reference").alias("n_base"), weighted("n_reference").alias("reference_mean"))
    both = totals.join(base, "feature", "left")
    upto = at_own.join(_below(at_own, "n", "below", group), ["feature", "slice", group]).withColumn(
        "upto", _running("n", "below", group)).join(both, [group, "feature"])
    gap = F.greatest(
        F.abs(F.col("upto") / F.col("n_all") - F.col("reference_upto") / F.col("n_base")),
        F.abs((F.col("upto") - F.col("n")) / F.col("n_all")
              - (F.col("reference_upto") - F.col("n_reference")) / F.col("n_base")))
    largest = upto.groupBy(group, "feature").agg(F.max(gap).alias("shift"))
    return both.join(largest, [group, "feature"]).select(
        group, "feature", F.col("n_all").alias("n"), "mean",
        F.coalesce("n_base", F.lit(0)).alias("n_reference"), "reference_mean", "shift")
