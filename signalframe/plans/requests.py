"""Batch jobs over the scoring-request log and the CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators import requests as req
from signalframe.operators import uploads
from signalframe.session import dataset_dir
from signalframe.sources.tables import publish_table, read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_requests")


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per request; rejected ones are also written to a quarantine table."""
    out = dataset_dir(spark, tables_dir, "tables")
    judged = req.validated(req.first_deliveries(_requests(spark, tables_dir)))
    # Only rejected requests keep their body, so that the quarantine needs no second check.
    verdicts = publish_table(judged.select(
        "request_id", "n_features", "status", "error_code", "received_at", "client_ref",
        F.when(F.col("status") == "rejected", F.col("body")).alias("body")), f"{out}/request_verdicts")
    publish_table(verdicts.where(F.col("status") == "rejected").select(
        "request_id", "received_at", "client_ref", "body", "error_code"), f"{out}/requests_quarantine")
    return verdicts.select("request_id", "n_features", "status", "error_code")


def late_request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.late_report(_requests(spark, tables_dir))


def approx_distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.approx_distinct_requests(_requests(spark, tables_dir))


def validate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per upload; rejected uploads and their reasons are also written."""
    out = dataset_dir(spark, tables_dir, "tables")
    verdicts = publish_table(uploads.upload_verdicts(read_table(spark, tables_dir, "upload_lines")),
                             f"{out}/upload_verdicts")
    publish_table(verdicts.where(F.col("status") == "rejected").select("upload_id", "reason"),
                  f"{out}/uploads_rejected")
    return verdicts


def catalog_upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.catalog_uploads(read_table(spark, tables_dir, "upload_lines"))


def catalog_file_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed signal and array files counted by lower-cased extension."""
    names = read_table(spark, tables_dir, "recordings").select(F.col("file_name").alias("f")).union(
        read_table(spark, tables_dir, "signal_frames").select(F.col("source_npz").alias("f"))
    ).where(F.col("f").isNotNull()).distinct()
    ext = F.when(F.col("f").contains("."), F.lower(F.substring_index(F.col("f"), ".", -1))).otherwise("")
    return names.groupBy(ext.alias("extension")).agg(F.count(F.lit(1)).alias("n_files"))


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the request-log jobs return; tests compare the jobs with it.
LATE_REQUEST_REPORT_SQL = """
SELECT client_ref, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS n_rows,
  count(*) FILTER (WHERE sent_at IS NULL) AS n_no_sent_at,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS n_late,
  max((epoch_us(received_at) - epoch_us(sent_at)) / 1e6) AS max_lag_seconds
FROM scoring_requests GROUP BY 1, 2
"""

CATALOG_FILE_TYPES_SQL = """
WITH f AS (
  SELECT file_name AS f FROM recordings UNION SELECT source_npz FROM signal_frames
)
SELECT CASE WHEN contains(f, '.') THEN lower(split_part(f, '.', -1)) ELSE '' END AS extension,
  count(*) AS n_files
FROM f WHERE f IS NOT NULL GROUP BY 1
"""
