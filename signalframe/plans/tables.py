"""Reports that treat every input table alike, whatever its layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators.layout import profile_columns
from signalframe.sources.tables import read_table

PROFILED = ("feature_rows", "signal_samples", "embeddings", "lineitem")


def profile_any_table(spark: SparkSession, tables_dir: str,
                      names: tuple[str, ...] = PROFILED) -> DataFrame:
    """Profile of every column of the named tables, found from their schemas alone."""
    parts = [profile_columns(read_table(spark, tables_dir, name)).select(
        F.lit(name).alias("table_name"), "*") for name in names]
    return reduce(DataFrame.unionByName, parts)
