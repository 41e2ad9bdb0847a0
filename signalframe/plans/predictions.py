"""Jobs over the log of deployed models' predictions.

Rows sharing a ``pred_id`` are exact copies, so de-duplication hashes the
key only.  Metric jobs use confirmed rows (``actual`` known) and derive all
numbers from one (model, actual, predicted) count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators import metrics
from signalframe.sources.tables import read_table

COLUMNS = ("pred_id", "model_name", "scored_at", "predicted", "confidence", "actual")


def distinct_predictions(log: DataFrame) -> DataFrame:
    """One row per pred_id; rows sharing it are exact copies."""
    return log.dropDuplicates(["pred_id"])


def confirmed(log: DataFrame) -> DataFrame:
    """Distinct predictions whose actual class is known."""
    return distinct_predictions(log.where(F.col("actual").isNotNull()))


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "prediction_log").select("pred_id", "model_name",
                                                                  "predicted", "actual")
    return metrics.cell_counts(confirmed(log), "model_name")


def accuracy_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy(_cells(spark, tables_dir)).withColumnRenamed("g", "model_name")


def weighted_metrics_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.weighted_metrics(_cells(spark, tables_dir)).withColumnRenamed("g", "model_name")


def classification_report_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(_cells(spark, tables_dir)).withColumnRenamed(
        "g", "model_name")


def confusion_matrix_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_cells(spark, tables_dir)).withColumnRenamed("g", "model_name")


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = _cells(spark, tables_dir)
    acc = metrics.accuracy(cells)
    wm = metrics.weighted_metrics(cells)
    return acc.join(wm, "g").select(F.col("g").alias("model_name"), "n", "accuracy",
                                    "precision", "recall", "f1")


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    acc = metrics.accuracy(_cells(spark, tables_dir))
    return metrics.best_by_accuracy(acc).select(F.col("g").alias("model_name"), "accuracy")


def label_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "prediction_log").select("actual", "predicted")
    return metrics.label_domain(log)


def confidence_calibration(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per model and confidence decile: rows, mean confidence, observed accuracy."""
    log = read_table(spark, tables_dir, "prediction_log").select(
        "pred_id", "model_name", "predicted", "actual", "confidence")
    rows = confirmed(log)
    b = F.least(F.greatest(F.ceil(F.col("confidence") * bins), F.lit(1)), F.lit(bins)).cast("int")
    return rows.groupBy("model_name", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"))


def prediction_mix_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each model predicts each class, confirmed or not."""
    from pyspark.sql import Window
    log = read_table(spark, tables_dir, "prediction_log").select("pred_id", "model_name", "predicted")
    counts = distinct_predictions(log).groupBy("model_name", "predicted").agg(
        F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("model_name"))
    return counts.select("model_name", "predicted", "count", (F.col("count") / total).alias("share"))


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the prediction-log jobs return; tests compare the jobs with it.
_CONFIRMED = """confirmed AS (
  SELECT DISTINCT pred_id, model_name, predicted, actual, confidence
  FROM prediction_log WHERE actual IS NOT NULL
)"""

ACCURACY_BY_MODEL_SQL = f"""
WITH {_CONFIRMED}
SELECT model_name, count(*) AS n, count(*) FILTER (WHERE predicted = actual) AS n_correct,
  (count(*) FILTER (WHERE predicted = actual))::DOUBLE / count(*) AS accuracy
FROM confirmed GROUP BY model_name
"""

PREDICTION_MIX_BY_MODEL_SQL = """
WITH d AS (SELECT DISTINCT pred_id, model_name, predicted FROM prediction_log)
SELECT model_name, predicted, count(*) AS count,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY model_name) AS share
FROM d GROUP BY model_name, predicted
"""

LABEL_DOMAIN_SQL = """
WITH l AS (
  SELECT actual AS label FROM prediction_log WHERE actual IS NOT NULL
  UNION SELECT predicted FROM prediction_log WHERE predicted IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY label) - 1)::INTEGER AS position, label FROM l
"""

CONFIDENCE_CALIBRATION_SQL = f"""
WITH {_CONFIRMED}
SELECT model_name, least(greatest(ceil(10 * confidence), 1), 10)::INTEGER AS bin,
  count(*) AS n, avg(confidence) AS mean_confidence,
  avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS accuracy
FROM confirmed GROUP BY 1, 2
"""

CONFUSION_MATRIX_BY_MODEL_SQL = f"""
WITH {_CONFIRMED},
labels AS (
  SELECT model_name, actual AS l FROM confirmed UNION SELECT model_name, predicted FROM confirmed
)
SELECT a.model_name, a.l AS actual, p.l AS predicted,
  (SELECT count(*) FROM confirmed c
   WHERE c.model_name = a.model_name AND c.actual = a.l AND c.predicted = p.l) AS count
FROM labels a JOIN labels p ON a.model_name = p.model_name
"""

WEIGHTED_METRICS_BY_MODEL_SQL = f"""
WITH {_CONFIRMED},
labels AS (
  SELECT model_name, actual AS c FROM confirmed UNION SELECT model_name, predicted FROM confirmed
),
per_class AS (
  SELECT l.model_name, l.c,
    (SELECT count(*) FROM confirmed x WHERE x.model_name = l.model_name AND x.actual = l.c) AS support,
    (SELECT count(*) FROM confirmed x WHERE x.model_name = l.model_name AND x.predicted = l.c) AS n_pred,
    (SELECT count(*) FROM confirmed x WHERE x.model_name = l.model_name AND x.actual = l.c
       AND x.predicted = l.c) AS tp
  FROM labels l
),
prf AS (
  SELECT model_name, support,
    CASE WHEN n_pred = 0 THEN 0 ELSE tp::DOUBLE / n_pred END AS p,
    CASE WHEN support = 0 THEN 0 ELSE tp::DOUBLE / support END AS r
  FROM per_class
)
SELECT model_name, sum(p * support) / sum(support) AS precision,
  sum(r * support) / sum(support) AS recall,
  sum(CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END * support) / sum(support) AS f1
FROM prf GROUP BY model_name
"""
