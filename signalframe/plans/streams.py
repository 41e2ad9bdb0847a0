"""Streaming jobs over an input folder, run until caught up.

Each job reads its table as a stream, keeps its checkpoint and output under
the work folder for that input folder, processes everything available and
returns the output table.  Running a job again resumes from its checkpoint,
so it neither repeats nor loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.plans.training import load_serving_model
from signalframe.session import dataset_dir
from signalframe.sources.tables import read_table, table_path
from signalframe.streaming import live_accuracy, predictions, requests, samples


def _out(spark: SparkSession, tables_dir: str, name: str) -> str:
    return dataset_dir(spark, tables_dir, "streams", name)


def dedupe_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    read_table(spark, tables_dir, "scoring_requests")
    return requests.dedupe_requests(spark, table_path(tables_dir, "scoring_requests"),
                                    _out(spark, tables_dir, "dedupe_requests"))


def request_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    read_table(spark, tables_dir, "scoring_requests")
    return requests.status_counts(spark, table_path(tables_dir, "scoring_requests"),
                                  _out(spark, tables_dir, "request_status"))


def model_accuracy_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    read_table(spark, tables_dir, "prediction_log")
    return predictions.accuracy_by_day(spark, table_path(tables_dir, "prediction_log"),
                                       _out(spark, tables_dir, "accuracy_by_day"))


def stream_sample_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec = read_table(spark, tables_dir, "recordings")
    return samples.ingest_samples(spark, table_path(tables_dir, "signal_samples"), rec,
                                  _out(spark, tables_dir, "sample_ingest"))


def score_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    read_table(spark, tables_dir, "scoring_requests")
    bundle = load_serving_model(spark, tables_dir)
    return requests.score_requests(spark, table_path(tables_dir, "scoring_requests"),
                                   _out(spark, tables_dir, "score_requests"), bundle)


def live_scoring_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    read_table(spark, tables_dir, "scoring_requests")
    bundle = load_serving_model(spark, tables_dir)
    return live_accuracy.live_accuracy(
        spark, table_path(tables_dir, "scoring_requests"), table_path(tables_dir, "request_outcomes"),
        _out(spark, tables_dir, "live_accuracy"), bundle)
