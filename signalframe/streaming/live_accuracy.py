"""Weekly accuracy of the scoring model, updated as inspections come in.

Scored requests and inspection outcomes are two streams, and either side of a request may come
first, weeks apart. Both go into one aggregate per request: its earliest delivery with the
prediction for it, and its outcome. A batch writes the requests that it touched, and the weeks are
counted from the last written row of each request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators.requests import DELIVERY_COLUMNS, validated
from signalframe.streaming.common import (
    BATCH_COLUMN, read_batches, read_stream, run_until_caught_up, stream_session, write_batch,
)

COUNTS = ("n_scored", "n_confirmed", "n_correct")
WEEKLY_SCHEMA = "week_start date, " + ", ".join(f"{c} long" for c in COUNTS)


def _order_key() -> F.Column:
    """Text that sorts deliveries by received_at, body, gateway and client time, nulls first."""
    time = lambda c: F.coalesce((F.unix_micros(c) + (1 << 62)).cast("string"), F.lit(""))
    text = lambda c: F.coalesce(F.concat(F.lit("1"), F.col(c)), F.lit("0"))
    return F.concat_ws("\x00", time("received_at"), text("body"), text("client_ref"), time("sent_at"))


def live_accuracy(spark: SparkSession, requests: str, outcomes: str, out_dir: str, bundle) -> DataFrame:
    """Per week of receipt: successful predictions, how many are confirmed, and how many were right.

    A request counts in the week of its earliest delivery and is judged on that delivery.
    Outcomes without a class and outcomes of unknown or rejected requests count nowhere.
    """
    session = stream_session(spark)
    checked = validated(read_stream(session, requests).select(*DELIVERY_COLUMNS)).withColumn(
        "delivery", _order_key())
    scored = bundle.score_arrays(
        checked, "features", keep=["request_id", "delivery", "received_at", "error_code"]).select(
        "request_id", "delivery", F.date_trunc("week", "received_at").cast("date").alias("week_start"),
        F.when(F.col("error_code") == "ok", F.col("prediction")).alias("prediction"),
        F.lit(None).cast("string").alias("actual"))
    found = read_stream(session, outcomes).where("actual IS NOT NULL").select(
        "request_id", F.lit(None).cast("string").alias("delivery"), F.lit(None).cast("date").alias("week_start"),
        F.lit(None).cast("string").alias("prediction"), "actual")
    # The time of the batch keeps the first prediction where a repeated delivery is scored by a newer model.
    delivered = F.when(F.col("delivery").isNotNull(), F.struct(
        "delivery", "batch_time", "week_start", "prediction"))
    requests_now = scored.unionByName(found).withColumn("batch_time", F.current_timestamp()).groupBy("request_id").agg(
        F.min(delivered).alias("d"), F.max("actual").alias("actual"))
    out = f"{out_dir}/by_request"
    judged, table = f"{out}/judged", f"{out}/weekly"

    def update(batch: DataFrame, batch_id: int) -> None:
        # Requests without a prediction are written too, as they may have had one before.
        write_batch(batch.where("d IS NOT NULL").select(
            "request_id", "d.week_start", F.col("d.prediction").isNotNull().alias("scored"),
            F.col("actual").isNotNull().alias("confirmed"),
            F.coalesce(F.col("d.prediction") == F.col("actual"), F.lit(False)).alias("correct")), judged, batch_id)
        last = F.max_by(F.struct("week_start", "scored", "confirmed", "correct"), BATCH_COLUMN)
        written = read_batches(batch.sparkSession, judged, keep_batch=True).where(F.col(BATCH_COLUMN) <= batch_id)
        counts = written.groupBy("request_id").agg(last.alias("r")).select("r.*").where("scored").groupBy(
            "week_start").agg(*(F.count_if(c).alias(n) for n, c in zip(COUNTS, ("scored", "confirmed", "correct"))))
        write_batch(counts.coalesce(1), table, batch_id)

    run_until_caught_up(requests_now, f"{out}/checkpoint", update, output_mode="update")
    weekly = read_batches(spark, table, f"{WEEKLY_SCHEMA}, {BATCH_COLUMN} long", keep_batch=True)
    latest = weekly.agg(F.max(BATCH_COLUMN)).first()[0]
    return weekly.where((F.col(BATCH_COLUMN) == latest) & (F.col("n_scored") > 0)).select(
        "week_start", *COUNTS,
        F.when(F.col("n_confirmed") > 0, F.col("n_correct") / F.col("n_confirmed")).alias("accuracy"))
