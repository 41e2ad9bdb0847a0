"""Jobs over the scoring-request log (one row per delivery)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.functions.requests import validate_body

DELIVERY_COLUMNS = ("request_id", "sent_at", "received_at", "client_ref", "body")


def first_deliveries(requests: DataFrame) -> DataFrame:
    """The earliest received delivery of each request.

    Ties go to the smaller body (NULL first), then client_ref and sent_at
    (NULL first).  ``min`` over a struct compares fields in that order and
    combines map-side, so repeated deliveries never meet in one buffer.
    """
    best = F.min(F.struct("received_at", "body", "client_ref", "sent_at"))
    return requests.groupBy("request_id").agg(best.alias("d")).select(
        "request_id", "d.sent_at", "d.received_at", "d.client_ref", "d.body")


def validated(requests: DataFrame) -> DataFrame:
    """Add n_features, error_code, status and the parsed features."""
    v = requests.withColumn("__v", validate_body(F.col("body")))
    return v.select(*requests.columns, F.col("__v.n_features").alias("n_features"),
                    F.col("__v.error_code").alias("error_code"),
                    F.when(F.col("__v.error_code") == "ok", "ok").otherwise("rejected").alias("status"),
                    F.col("__v.features").alias("features"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Status of every distinct request, judged on its first delivery."""
    return validated(first_deliveries(requests)).select(
        "request_id", "n_features", "status", "error_code")


def status_counts(requests: DataFrame, window: str = "1 hour") -> DataFrame:
    """Deliveries per gateway and hour, split into valid and rejected."""
    v = validated(requests.select("client_ref", "received_at", "body"))
    return v.groupBy("client_ref", F.window("received_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") != "ok").alias("n_rejected"),
    ).select("client_ref", F.col("w.start").alias("window_start"), "n_rows", "n_ok", "n_rejected")


def late_report(requests: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per gateway and UTC day: deliveries, missing client times, late ones, max lag."""
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))
    lag_s = lag / 1e6
    day = F.to_date(F.col("received_at"))
    return requests.groupBy("client_ref", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("sent_at").isNull()).alias("n_no_sent_at"),
        F.count_if(lag_s > late_after_seconds).alias("n_late"),
        F.max(lag_s).alias("max_lag_seconds"))


def approx_distinct_requests(requests: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per gateway and UTC day: deliveries and an HLL++ estimate of distinct requests."""
    day = F.to_date(F.col("received_at"))
    return requests.groupBy("client_ref", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("request_id", rsd=relative_sd).alias("approx_requests"))
