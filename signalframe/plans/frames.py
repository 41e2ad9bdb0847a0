"""Jobs over the spectrogram frame table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators import frames
from signalframe.session import dataset_dir
from signalframe.sources.tables import publish_table, read_table


def prepare_frame_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count frames per raw label, featurise every frame and write the feature table."""
    fr = read_table(spark, tables_dir, "signal_frames")
    out = dataset_dir(spark, tables_dir, "tables")
    publish_table(frames.raw_label_counts(fr), f"{out}/frame_raw_label_counts")
    return publish_table(frames.frame_features(fr), f"{out}/frame_features")


def frame_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frames.quality_report(read_table(spark, tables_dir, "signal_frames"))


def frame_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frames.class_baseline(read_table(spark, tables_dir, "signal_frames"))


def read_frame_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frames.frame_arrays(read_table(spark, tables_dir, "signal_frames"))


def catalog_array_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frames.array_catalog(read_table(spark, tables_dir, "signal_frames"))
