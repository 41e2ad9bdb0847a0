"""Training rows, a stratified split with exact quotas, scaling and label indices.

The split is deterministic for a seed whatever the partitioning: rows are
ordered inside their class by a seeded 64-bit hash of the key.  To avoid
ranking a whole class in one task, rows are first counted per (class, hash
bucket); whole buckets below the class's quota go to the test side, whole
buckets above it to the train side, and only the one boundary bucket per
class is ranked row by row.  The bucket table has classes x 4096 rows
whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.config import FEATURES, SEED, TEST_FRACTION, UNKNOWN
from signalframe.session import checkpoint_dir
from signalframe.sources.feature_text import complete_rows, labelled_features

BUCKET_BITS = 12


def training_rows(raw_features: DataFrame) -> DataFrame:
    """Distinct feature rows with all nineteen features and a known class."""
    lab = labelled_features(raw_features)
    return complete_rows(lab).where(F.col("label") != UNKNOWN).select("row_id", *FEATURES, "label")


def class_quotas(df: DataFrame, label: str = "label",
                 test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Test rows per class: ceil(f n) shared by largest remainder (ties by name)."""
    # Decimals, because a product of two row counts can pass the range of a long.
    whole = "decimal(19,0)"
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).cast(whole).alias("n_c"))
    all_rows = Window.partitionBy()
    with_n = counts.withColumn("n", F.sum("n_c").over(all_rows).cast(whole))
    n_test = F.ceil(F.col("n") * F.lit(Decimal(str(test_fraction))))
    base = with_n.withColumn("n_test", n_test.cast(whole)).select(
        "*", F.expr("n_test * n_c div n").alias("fl"), F.expr("n_test * n_c % n").alias("rem"))
    extra = F.col("n_test") - F.sum("fl").over(all_rows)
    rank = F.row_number().over(Window.orderBy(F.desc("rem"), F.col("label").cast("binary")))
    return base.select("label", F.col("n_c").cast("long"), (F.col("fl") + F.when(rank <= extra, 1).otherwise(0))
                       .cast("long").alias("quota"))


def stratified_split(df: DataFrame, key: str = "row_id", label: str = "label",
                     test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Add ``split`` ('test' or 'train') with exactly each class's quota of test rows."""
    # The rows are read several times below, and computing them may be the larger part.
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    h = F.xxhash64(F.col(key), F.lit(seed))
    rows = df.select("*", h.alias("__h"), F.shiftright(h, 64 - BUCKET_BITS).alias("__b"))
    buckets = rows.groupBy(F.col(label).alias("__l"), "__b").agg(F.count(F.lit(1)).alias("__nb"))
    quotas = class_quotas(df, label, test_fraction).select(F.col("label").alias("__l"), "quota")
    w = Window.partitionBy("__l").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    bk = buckets.join(quotas, "__l").select(
        "__l", "__b", "__nb", "quota", F.coalesce(F.sum("__nb").over(w), F.lit(0)).alias("__before"))
    decided = bk.select(
        F.col("__l").alias("__dl"), F.col("__b").alias("__db"),
        F.when(F.col("__before") + F.col("__nb") <= F.col("quota"), F.lit("test"))
        .when(F.col("__before") >= F.col("quota"), F.lit("train")).alias("__side"),
        (F.col("quota") - F.col("__before")).alias("__take"))
    # classes x 4096 rows at most, independent of the data size.
    tagged = rows.join(F.broadcast(decided),
                       (F.col(label) == F.col("__dl")) & (F.col("__b") == F.col("__db")))
    settled = tagged.where(F.col("__side").isNotNull()).select(
        *df.columns, F.col("__side").alias("split"))
    rk = F.row_number().over(Window.partitionBy("__dl", "__db").orderBy("__h", key))
    boundary = tagged.where(F.col("__side").isNull()).select(
        *df.columns, F.when(rk <= F.col("__take"), "test").otherwise("train").alias("split"))
    return settled.unionByName(boundary)


def fit_scaler(train: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: ordinal, training mean, population std (1 when 0) and rows used."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    wide = train.agg(*aggs)
    body = ", ".join(f"{i}, '{c}', `{c}__m`, `{c}__s`" for i, c in enumerate(cols))
    long = wide.selectExpr("__n", f"stack({len(cols)}, {body}) AS (ordinal, feature, mean, sd)")
    return long.select(
        F.col("ordinal").cast("int"), "feature", "mean",
        F.when((F.col("sd") == 0) | F.col("sd").isNull(), F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
        F.col("__n").cast("long").alias("n_rows"))


def scaler_params(stats: DataFrame) -> list[tuple[str, float, float]]:
    """The fitted (feature, mean, scale) triples, in column order (a fixed-size result)."""
    rows = stats.orderBy("ordinal").collect()
    return [(r["feature"], float(r["mean"]), float(r["scale"])) for r in rows]


def apply_scaler(df: DataFrame, params: Sequence[tuple[str, float, float]],
                 keep: Sequence[str] = ()) -> DataFrame:
    """Standardise feature columns with fitted statistics: (x - mean) / scale."""
    return df.select(*keep, *[((F.col(f) - F.lit(m)) / F.lit(s)).alias(f) for f, m, s in params])


def class_list(df: DataFrame, label: str = "label") -> list[str]:
    """Distinct classes in code-point order (a list of at most a few names)."""
    rows = df.select(label).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda s: s.encode("utf-8"))


def encode_labels(df: DataFrame, classes: Sequence[str], label: str = "label",
                  out: str = "label_index") -> DataFrame:
    """Class name to its 0-based position in ``classes``."""
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)) - 1
    return df.withColumn(out, pos.cast("int"))


def decode_labels(df: DataFrame, classes: Sequence[str], index: str = "label_index",
                  out: str = "label") -> DataFrame:
    """Index back to the class name."""
    return df.withColumn(out, F.element_at(F.array(*[F.lit(c) for c in classes]),
                                           F.col(index).cast("int") + 1))
