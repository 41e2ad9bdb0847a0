"""Streams over scoring requests: first deliveries, hourly status, scoring.

A request may be delivered several times, and an earlier delivery may arrive in a later batch.
The earliest one known of each request is therefore kept as stream state. A batch emits a request
only when it is new or when the batch brings an earlier delivery of it, so the output is appended
and no batch reads earlier output. Where a request was emitted again, readers take the earlier delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators.requests import DELIVERY_COLUMNS, first_deliveries, validated
from signalframe.streaming.common import (
    BATCH_COLUMN, read_batches, read_stream, run_until_caught_up, stream_session, write_batch,
)

KEPT_SCHEMA = ("request_id long, sent_at timestamp, received_at timestamp, "
               "client_ref string, body string")
RESULT_SCHEMA = ("request_id long, status string, prediction string, confidence double, "
                 "probabilities map<string,double>")


def earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Requests of a stream whose earliest delivery came with the current batch (update mode).

    The time of the batch is the last field compared. So the state of a request changes only for
    a truly earlier delivery, and a repeated one leaves the time of its first batch in place.
    """
    best = F.min(F.struct("received_at", "body", "client_ref", "sent_at", "batch_time"))
    return (deliveries.withColumn("batch_time", F.current_timestamp())
            .groupBy("request_id").agg(best.alias("d"))
            .where(F.col("d.batch_time") == F.current_timestamp())
            .select("request_id", "d.sent_at", "d.received_at", "d.client_ref", "d.body"))


def dedupe_requests(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Keep the first received copy of each request in ``out_dir/kept``.

    The earliest delivery wins over all batches, ties by body, gateway and client time.
    """
    stream = read_stream(stream_session(spark), source).select(*DELIVERY_COLUMNS)
    run_until_caught_up(earliest_deliveries(stream), f"{out_dir}/checkpoint",
                        lambda batch, batch_id: write_batch(batch, f"{out_dir}/kept", batch_id),
                        output_mode="update")
    return first_deliveries(read_batches(spark, f"{out_dir}/kept", KEPT_SCHEMA))


def status_counts(spark: SparkSession, source: str, out_dir: str,
                  window: str = "1 hour") -> DataFrame:
    """Hourly deliveries per gateway, valid vs rejected, kept as a running table.

    A streaming aggregation in complete mode: the state holds one row per
    gateway and hour, late rows still count in their own window, and each
    batch replaces the output table with the updated counts.
    """
    table = f"{out_dir}/counts"
    stream = validated(read_stream(spark, source).select("client_ref", "received_at", "body"))
    counts = stream.groupBy("client_ref", F.window("received_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") != "ok").alias("n_rejected"),
    ).select("client_ref", F.col("w.start").alias("window_start"), "n_rows", "n_ok", "n_rejected")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    run_until_caught_up(counts, f"{out_dir}/checkpoint", each, output_mode="complete")
    return spark.read.parquet(table)


def score_requests(spark: SparkSession, source: str, out_dir: str, bundle) -> DataFrame:
    """Score each request on its earliest delivery with a loaded model bundle.

    Valid requests get prediction, confidence and a probability map; the
    others get status 'error' and go to the quarantine table with their
    error code. A request is scored again only if an earlier delivery of it turns up.
    """
    results = f"{out_dir}/results"
    quarantine = f"{out_dir}/quarantine"

    def each(batch: DataFrame, batch_id: int) -> None:
        v = validated(batch).persist()
        ok = v.where(F.col("error_code") == "ok")
        scored = bundle.score_arrays(ok, "features", keep=["request_id"]).select(
            "request_id", F.lit("success").alias("status"), "prediction", "confidence",
            "probabilities")
        bad = v.where(F.col("error_code") != "ok")
        errors = bad.select("request_id", F.lit("error").alias("status"),
                            F.lit(None).cast("string").alias("prediction"),
                            F.lit(None).cast("double").alias("confidence"),
                            F.lit(None).cast("map<string,double>").alias("probabilities"))
        write_batch(bad.select("request_id", "received_at", "client_ref", "body", "error_code"),
                    quarantine, batch_id)
        write_batch(scored.unionByName(errors), results, batch_id)
        v.unpersist()

    stream = read_stream(stream_session(spark), source).select(*DELIVERY_COLUMNS)
    run_until_caught_up(earliest_deliveries(stream), f"{out_dir}/checkpoint", each, output_mode="update")
    written = read_batches(spark, results, f"{RESULT_SCHEMA}, {BATCH_COLUMN} long", keep_batch=True)
    row = F.struct("status", "prediction", "confidence", "probabilities")
    return written.groupBy("request_id").agg(F.max_by(row, BATCH_COLUMN).alias("r")).select("request_id", "r.*")
