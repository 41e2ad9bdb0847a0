"""Continuous ingest of signal samples with the batch ingest's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.numbers import nan_to_null
from signalframe.operators.signals import chosen_variables
from signalframe.streaming.common import (
    read_batches, read_stream, run_until_caught_up, stream_session, write_batch,
)

SAMPLES_SCHEMA = "source_file string, sample_idx long, value double, label string"


def ingest_samples(spark: SparkSession, samples_source: str, recordings: DataFrame,
                   out_dir: str) -> DataFrame:
    """Append each new (file, index) sample of catalogued signal variables.

    The sample stream is joined with the static catalogue; the streaming
    de-duplication keeps one row per (file, index) across all batches, its
    state in the checkpoint (RocksDB-backed, so it spills to disk).  A second
    query counts the rows of files missing from the catalogue into a report,
    repeated rows included.
    """
    chosen = chosen_variables(recordings)
    stream = read_stream(stream_session(spark), samples_source).select("source_file", "var_name", "sample_idx", "value")
    table = f"{out_dir}/samples"

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("source_file", "sample_idx", nan_to_null(F.col("value")).alias("value"),
                                 "label"), table, batch_id)

    def report(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows")),
                    f"{out_dir}/uncatalogued", batch_id)

    # Exact copies share every column, so de-duplicating on the sample key
    # keeps the same value whichever copy arrives first.
    uniq = stream.join(chosen, ["source_file", "var_name"]).dropDuplicates(["source_file", "sample_idx"])
    run_until_caught_up(stream.join(chosen, "source_file", "left_anti"),
                        f"{out_dir}/uncatalogued_checkpoint", report)
    run_until_caught_up(uniq, f"{out_dir}/checkpoint", append)
    return read_batches(spark, table, SAMPLES_SCHEMA)
