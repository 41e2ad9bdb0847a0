"""Reading the input tables of a folder and writing result tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from signalframe.session import apply_job_settings


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of an input folder.

    Column pruning and filter pushdown reach the Parquet scan through
    Catalyst, so callers simply select what they need.  Reading also applies
    the session settings the jobs rely on (``apply_job_settings``).
    """
    apply_job_settings(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return that version.

    A version has a folder of its own, and its name is listed once it is complete. So a job
    that stops half-way leaves the last complete version current, and whoever reads an earlier
    version is never disturbed. Versions that nobody reads any more can be deleted by age: their
    names begin with the time of writing.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{path}/data/{version}")
    listed = df.sparkSession.createDataFrame([(version,)], "version string")
    listed.coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return df.sparkSession.read.parquet(f"{path}/data/{version}")


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions of a published table, oldest first."""
    return [r[0] for r in spark.read.parquet(f"{path}/versions").orderBy("version").collect()]


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a published table."""
    return spark.read.parquet(f"{path}/data/{table_versions(spark, path)[-1]}")
