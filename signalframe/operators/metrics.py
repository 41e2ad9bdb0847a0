"""Classification metrics from (group, actual, predicted) rows.

Everything derives from one aggregation: counts per (group, actual,
predicted) cell.  Per-class totals and the label domain are small
aggregations of those cells, so the raw rows are scanned once and the
remaining work is over at most groups x classes^2 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.config import MODEL_ORDER


def cell_counts(df: DataFrame, group: str, actual: str = "actual",
                predicted: str = "predicted") -> DataFrame:
    """Rows per (group, actual, predicted)."""
    return df.groupBy(F.col(group).alias("g"), F.col(actual).alias("actual"),
                      F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("cnt"))


def per_class(cells: DataFrame) -> DataFrame:
    """Per group and class: tp, predicted total, actual total (support)."""
    act = cells.groupBy("g", F.col("actual").alias("c")).agg(
        F.sum("cnt").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("cnt")).otherwise(0)).alias("tp"))
    pred = cells.groupBy("g", F.col("predicted").alias("c")).agg(F.sum("cnt").alias("n_pred"))
    both = act.join(pred, ["g", "c"], "full")
    tp = F.coalesce(F.col("tp"), F.lit(0))
    support = F.coalesce(F.col("support"), F.lit(0)).cast("long")
    n_pred = F.coalesce(F.col("n_pred"), F.lit(0))
    precision = F.coalesce(F.try_divide(tp, n_pred), F.lit(0.0)).cast("double")
    recall = F.coalesce(F.try_divide(tp, support), F.lit(0.0)).cast("double")
    s = both.select("g", "c", support.alias("support"), precision.alias("precision"),
                    recall.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return s.withColumn("f1", f1)


def accuracy(cells: DataFrame) -> DataFrame:
    """Per group: rows, correct rows and their share."""
    return cells.groupBy("g").agg(
        F.sum("cnt").alias("n"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("cnt")).otherwise(0)).alias("n_correct"),
    ).select("g", F.col("n").cast("long").alias("n"),
             F.col("n_correct").cast("long").alias("n_correct"),
             (F.col("n_correct") / F.col("n")).alias("accuracy"))


def weighted_metrics(cells: DataFrame) -> DataFrame:
    """Per group: support-weighted precision, recall and F1."""
    pc = per_class(cells)
    return pc.groupBy("g").agg(
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1"))


def classification_report(cells: DataFrame) -> DataFrame:
    """Per group: a row per class, then 'macro avg' and 'weighted avg'."""
    pc = per_class(cells)
    rows = pc.select("g", F.col("c").alias("row"), "precision", "recall", "f1", "support")
    macro = pc.groupBy("g").agg(
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.sum("support").cast("long").alias("support"),
    ).select("g", F.lit("macro avg").alias("row"), "precision", "recall", "f1", "support")
    weighted = weighted_metrics(cells).join(
        pc.groupBy("g").agg(F.sum("support").cast("long").alias("support")), "g").select(
        "g", F.lit("weighted avg").alias("row"), "precision", "recall", "f1", "support")
    return rows.unionByName(macro).unionByName(weighted)


def confusion_matrix(cells: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Dense per-group actual x predicted counts, zero cells included.

    The label grid is the sorted union of each group's actual and predicted
    values (or ``labels`` when given, dropping other labels).  The grid
    is built per group from that label list, so it is classes^2 rows per
    group, independent of the number of scored rows.
    """
    if labels is None:
        dom = cells.select("g", F.col("actual").alias("l")).union(
            cells.select("g", F.col("predicted").alias("l"))).where(
            F.col("l").isNotNull()).groupBy("g").agg(F.array_sort(F.collect_set("l")).alias("ls"))
    else:
        dom = cells.select("g").distinct().select("g", F.array(*[F.lit(x) for x in labels]).alias("ls"))
    grid = dom.select("g", F.explode("ls").alias("actual"), "ls").select(
        "g", "actual", F.explode("ls").alias("predicted"))
    return grid.join(cells, ["g", "actual", "predicted"], "left").select(
        "g", "actual", "predicted", F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("count"))


def best_by_accuracy(acc: DataFrame, order: Sequence[str] = MODEL_ORDER) -> DataFrame:
    """The group with the highest accuracy; ties go to the earlier group in ``order``."""
    found = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("g"))
    pos = F.when(found > 0, found).otherwise(F.lit(len(order) + 1))
    w = Window.orderBy(F.desc("accuracy"), pos, F.col("g"))
    return acc.select("g", "accuracy", F.row_number().over(w).alias("__r")).where(
        F.col("__r") == 1).drop("__r")


def label_domain(df: DataFrame, cols: Sequence[str] = ("actual", "predicted")) -> DataFrame:
    """Distinct non-null labels over ``cols``, with 0-based sorted position."""
    vals = None
    for c in cols:
        part = df.select(F.col(c).alias("label")).where(F.col("label").isNotNull()).distinct()
        vals = part if vals is None else vals.union(part)
    vals = vals.distinct()
    # Binary (code point) order: compare the UTF-8 bytes.
    w = Window.orderBy(F.col("label").cast("binary"))
    return vals.select((F.row_number().over(w) - 1).cast("int").alias("position"), "label")
