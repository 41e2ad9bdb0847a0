"""Daily accuracy per model, maintained as the prediction log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.streaming.common import read_stream, run_until_caught_up


def accuracy_by_day(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Per model and UTC day: scored, confirmed and correct predictions.

    Copies of a prediction share pred_id. There is no watermark, because late
    predictions count in their own day; so the state keeps every pred_id.
    The daily counts are a complete-mode aggregation (one state row per
    model and day) and each batch replaces the output table.
    """
    table = f"{out_dir}/daily"
    log = read_stream(spark, source).select("pred_id", "model_name", "scored_at", "predicted", "actual")
    uniq = log.dropDuplicates(["pred_id"])
    daily = uniq.groupBy("model_name", F.to_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("actual").isNotNull()).alias("n_confirmed"),
        F.count_if(F.col("actual").isNotNull() & (F.col("predicted") == F.col("actual"))).alias("n_correct"))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.select("*", F.when(F.col("n_confirmed") > 0, F.col("n_correct") / F.col("n_confirmed"))
                     .alias("accuracy")).write.mode("overwrite").parquet(table)

    run_until_caught_up(daily, f"{out_dir}/checkpoint", each, output_mode="complete")
    return spark.read.parquet(table)
