"""Jobs over the text feature table: typing, cleaning and profiling.

Each job parses the nineteen text cells into doubles (bad text becomes
NULL), keeps one row per ``row_id`` and attaches the normalised class,
then runs one profiling operator.  Parsing and labelling are narrow, so
the only shuffle before the operator is the de-duplication on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.config import CLASSES, FEATURES, FREQUENCY_FEATURES, UNKNOWN
from signalframe.functions.labels import normalize_label
from signalframe.operators import compare, profile
from signalframe.operators.correlation import correlation_matrix as pairwise_correlation
from signalframe.operators.reshape import melt, pivot_classes
from signalframe.session import dataset_dir
from signalframe.sources import feature_text
from signalframe.sources.tables import publish_table, read_table

FIRST_TEN = FEATURES[:10]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_rows")


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed features with the normalised class, one row per row_id."""
    return feature_text.labelled_features(_raw(spark, tables_dir))


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed features with raw label and note, one row per row_id."""
    return feature_text.typed_features(_raw(spark, tables_dir))


def typed_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed feature table (replacing any earlier copy) and read it back."""
    path = dataset_dir(spark, tables_dir, "tables", "typed_features")
    return publish_table(typed(spark, tables_dir), path)


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and raw labels of rows whose nineteen features all parse."""
    return feature_text.complete_rows(typed(spark, tables_dir)).select("row_id", "label_original")


def melt_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form: one row per row and feature, with its class and value."""
    return melt(labelled(spark, tables_dir).select("row_id", "label", *FEATURES),
                ["row_id", "label"], FEATURES)


def class_profile_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature x class table of means, with a column for every class."""
    means = profile.class_means(labelled(spark, tables_dir))
    return pivot_classes(means, "feature", "label", "mean", [*CLASSES, UNKNOWN]).select(
        "feature", *[F.col(c).cast("double").alias(c) for c in [*CLASSES, UNKNOWN]])


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.class_distribution(labelled(spark, tables_dir))


def class_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.class_imbalance(labelled(spark, tables_dir))


def distinct_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_classes(labelled(spark, tables_dir))


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.overview(typed(spark, tables_dir))


def describe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe(typed(spark, tables_dir))


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_report(typed(spark, tables_dir))


def feature_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.histogram(typed(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_stats(labelled(spark, tables_dir))


def class_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.class_means(labelled(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairwise_correlation(typed(spark, tables_dir))


def correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlated_pairs(correlation_matrix(spark, tables_dir))


def first_correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.first_correlated_pairs(correlation_matrix(spark, tables_dir))


def feature_correlation_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairwise_correlation(labelled(spark, tables_dir), group="label")


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.iqr_outliers(typed(spark, tables_dir))


def top_outlier_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_outlier_features(iqr_outliers(spark, tables_dir))


def compare_two_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.compare_two_classes(labelled(spark, tables_dir), "Normal", "Ball")


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.head_rows(typed(spark, tables_dir).select("row_id", *FIRST_TEN, "label_original"),
                             "row_id")


def tail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.tail_rows(typed(spark, tables_dir).select("row_id", *FIRST_TEN, "label_original"),
                             "row_id")


def feature_cell_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_text.cell_errors(_raw(spark, tables_dir))


def bearing_feature_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class means over complete rows minus the Normal class's means."""
    return compare.baseline_delta(labelled(spark, tables_dir), complete_rows=True)


def condition_feature_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class means skipping missing values, minus the Normal class's means."""
    return compare.baseline_delta(labelled(spark, tables_dir))


def frequency_feature_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The band and energy features' class means minus Normal's."""
    df = labelled(spark, tables_dir).select("row_id", "label", *FREQUENCY_FEATURES)
    return compare.baseline_delta(df, cols=FREQUENCY_FEATURES)


def approx_feature_quantiles(spark: SparkSession, tables_dir: str,
                             relative_error: float = 0.001) -> DataFrame:
    """Approximate quartiles per feature with rank error within 0.01 n."""
    from signalframe.operators.quantiles import approx_quantiles
    names = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    long = melt(typed(spark, tables_dir).select(*FEATURES), [], FEATURES)
    q = approx_quantiles(long, ["feature"], "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"],
                         relative_error)
    return names.join(q, "feature", "left").select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "p25", "p50", "p75")


def explore_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One long exploratory report: shape, classes, statistics, gaps, bins, boxes,
    correlations and outliers, as (section, item, metric, value) rows."""
    t = typed(spark, tables_dir).persist()
    lab = t.withColumn("label", normalize_label(F.col("label_original")))

    def rows(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
        long = df.select(item.alias("item"), *[F.col(m).cast("double").alias(m) for m in metrics])
        return long.unpivot(["item"], metrics, "metric", "value").select(
            F.lit(section).alias("section"), F.col("item").cast("string").alias("item"),
            "metric", "value")

    parts = [
        rows(profile.overview(t), "overview", F.col("column_name"), ["ordinal", "n_rows", "n_columns"]),
        rows(profile.class_distribution(lab), "classes", F.col("label"), ["count", "percent"]),
        rows(profile.class_imbalance(lab), "imbalance", F.lit("all"), ["max_count", "min_count", "ratio"]),
        rows(profile.describe(t), "describe", F.col("feature"),
             ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        rows(profile.missing_report(t), "missing", F.col("column_name"), ["n_missing", "pct_missing"]),
        rows(profile.histogram(t), "histogram", F.concat_ws("#", "feature", "bin"),
             ["lower", "upper", "count"]),
        rows(profile.box_stats(lab), "box", F.concat_ws("#", "label", "feature"),
             ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]),
        rows(profile.correlated_pairs(pairwise_correlation(t)), "correlated_pairs",
             F.concat_ws("#", "feature_a", "feature_b"), ["r"]),
        rows(profile.iqr_outliers(t), "outliers", F.col("feature"), ["n_outliers", "pct_outliers"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what some feature-table jobs return; tests compare the jobs with it.
_CELL = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

FEATURE_CELL_ERRORS_SQL = "WITH d AS (SELECT DISTINCT * FROM feature_rows)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, count(*) FILTER (WHERE "{f}" IS NULL) AS n_null,
  count(*) FILTER (WHERE "{f}" IS NOT NULL AND {_CELL.format(c=f'"{f}"')} = '') AS n_blank,
  count(*) FILTER (WHERE {_CELL.format(c=f'"{f}"')} <> ''
                   AND NOT regexp_full_match({_CELL.format(c=f'"{f}"')}, '{_NUMBER}')) AS n_bad,
  count(*) FILTER (WHERE regexp_full_match({_CELL.format(c=f'"{f}"')}, '{_NUMBER}')) AS n_ok
FROM d""" for f in FEATURES)

DROP_INCOMPLETE_ROWS_SQL = "SELECT DISTINCT row_id, label_original FROM feature_rows WHERE " + " AND ".join(
    f"regexp_full_match({_CELL.format(c=f'coalesce(\"{f}\", \'\')')}, '{_NUMBER}')" for f in FEATURES)
