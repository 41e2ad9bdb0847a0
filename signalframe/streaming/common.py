"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_session(spark: SparkSession) -> SparkSession:
    """A session with the caller's settings that keeps stream state in RocksDB.

    State that grows with the number of keys then lies on disk and not in executor memory.
    The caller's own session is left as it is.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.") and session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return session


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table (file or folder) as a streaming source with its own schema.

    The file source watches folders; a table stored as one file is streamed
    from its folder with a file-name filter.
    """
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = static.inputFiles()
    folder, name = path.rstrip("/").rsplit("/", 1)
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str | None = None,
                 keep_batch: bool = False) -> DataFrame:
    """All micro-batches written to ``table``, without the batch column unless it is wanted."""
    try:
        df = spark.read.parquet(table)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df if keep_batch else df.drop(BATCH_COLUMN)


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        each_batch: Callable[[DataFrame, int], None] | None = None,
                        output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now, then stop; a later run resumes."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if each_batch is not None:
        writer = writer.foreachBatch(each_batch)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
