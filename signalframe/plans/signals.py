"""Jobs over the recording catalogue and the raw signal samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators import recordings, signals
from signalframe.session import dataset_dir
from signalframe.sources.tables import publish_table, read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "recordings"),
            read_table(spark, tables_dir, "signal_samples"))


def ingest_signal_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled samples table and its two reports; return the samples.

    Reports: catalogued files skipped for having no signal variable, and
    sample rows whose file is not catalogued.
    """
    rec, samples = _inputs(spark, tables_dir)
    out = dataset_dir(spark, tables_dir, "tables")
    publish_table(signals.files_without_signal(rec), f"{out}/samples_skipped_files")
    publish_table(signals.uncatalogued_samples(rec, samples), f"{out}/samples_uncatalogued")
    return publish_table(signals.ingest(rec, samples), f"{out}/samples")


def recording_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec, samples = _inputs(spark, tables_dir)
    return signals.ingest_report(rec, samples)


def signal_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.signal_statistics(read_table(spark, tables_dir, "signal_samples"))


def approx_signal_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.approx_signal_quantiles(read_table(spark, tables_dir, "signal_samples"))


def signal_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec, samples = _inputs(spark, tables_dir)
    return signals.class_baseline(rec, samples)


def signal_frames_from_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the frames that the ingested signals are cut into."""
    frames = recordings.recording_frames(*_inputs(spark, tables_dir))
    return publish_table(frames, dataset_dir(spark, tables_dir, "tables", "recording_frames"))


def vibration_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recordings.vibration_indicators(*_inputs(spark, tables_dir))
