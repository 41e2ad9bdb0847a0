"""Jobs over spectrogram frames (one row per 2-D frame)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.config import BASELINE_CLASS, FEATURES, UNKNOWN
from signalframe.functions.frame_stats import frame_is_usable, with_frame_statistics
from signalframe.functions.labels import normalize_label
from signalframe.operators.compare import with_baseline
from signalframe.operators.profile import class_means


def frame_features(frames: DataFrame) -> DataFrame:
    """The nineteen statistics of every frame with its class and raw label."""
    feats = with_frame_statistics(frames.select("frame_id", "frame", "label_original"))
    return feats.select("frame_id", *FEATURES,
                        normalize_label(F.col("label_original")).alias("label"), "label_original")


def raw_label_counts(frames: DataFrame) -> DataFrame:
    """Frames per raw label text, counted before featurising."""
    return frames.groupBy("label_original").agg(F.count(F.lit(1)).alias("n_frames"))


def quality_report(frames: DataFrame) -> DataFrame:
    """Per array file: frames that are unusable, non-square, constant or unlabelled."""
    fr = F.col("frame")
    usable = frame_is_usable("frame")
    width = F.size(F.try_element_at(fr, F.lit(1)))
    ragged = F.exists(fr, lambda r: F.size(r) != width)
    non_square = usable & (ragged | (F.size(fr) != width))
    flat = F.flatten(fr)
    constant = usable & (F.array_min(flat) == F.array_max(flat))
    unknown = normalize_label(F.col("label_original")) == F.lit(UNKNOWN)
    return frames.groupBy("source_npz").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count_if(~usable).alias("n_unusable"),
        F.count_if(non_square).alias("n_non_square"),
        F.count_if(constant).alias("n_constant"),
        F.count_if(unknown).alias("n_unknown_label"))


def frame_arrays(frames: DataFrame) -> DataFrame:
    """Every frame with its own index and label; ``error`` says why a frame is no full matrix."""
    fr = F.col("frame")
    width = F.size(F.get(fr, F.lit(0)))
    even = F.forall(fr, lambda r: r.isNotNull() & (F.size(r) == width))
    error = (F.when(fr.isNull(), "null frame").when(F.size(fr) == 0, "empty frame")
             .when(~F.coalesce(even, F.lit(False)), "ragged frame"))
    return frames.select("source_npz", "frame_idx", "frame", "label_original", error.alias("error"))


def array_catalog(frames: DataFrame) -> DataFrame:
    """Per array file, key and frame shape: number of values, their statistics and a preview.

    ``shape`` is frames x rows x columns for the key ``data``, with null rows and columns
    for frames that have an ``error``, and the number of labels for ``labels``. Null and NaN
    cells count as values but not in the statistics. The preview is the start of the first frame.
    """
    arrays = frame_arrays(frames)
    fr, good = F.col("frame"), F.col("error").isNull()
    cells = arrays.select(
        "source_npz", "frame_idx", "error",
        F.when(good, F.size(fr)).cast("long").alias("rows"),
        F.when(good, F.size(F.get(fr, F.lit(0)))).cast("long").alias("columns"),
        F.slice(F.get(fr, F.lit(0)), 1, 5).alias("start"),
        F.posexplode_outer(F.flatten(F.filter(fr, lambda r: r.isNotNull()))).alias("place", "cell"))
    first = F.coalesce(F.col("place"), F.lit(0)) == 0
    value = F.when(~F.isnan("cell"), F.col("cell"))
    data = cells.groupBy("source_npz", "rows", "columns", "error").agg(
        F.count_if(first).alias("n_frames"), F.count("place").alias("n_values"),
        F.min(value).alias("min"), F.max(value).alias("max"), F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("std"),
        F.min(F.when(first, F.struct("frame_idx", "start")))["start"].alias("preview"),
    ).select("source_npz", F.lit("data").alias("key"), F.array("n_frames", "rows", "columns").alias("shape"),
             F.lit("double").alias("dtype"), "n_values", "min", "max", "mean", "std", "preview", "error")
    labels = arrays.groupBy("source_npz").agg(F.count(F.lit(1)).alias("n_values")).select(
        "source_npz", F.lit("labels").alias("key"), F.array("n_values").alias("shape"),
        F.lit("string").alias("dtype"), "n_values")
    return data.unionByName(labels, allowMissingColumns=True)


def class_baseline(frames: DataFrame, baseline: str = BASELINE_CLASS) -> DataFrame:
    """Per class and statistic: mean over usable frames minus the Normal mean."""
    usable = frames.where(frame_is_usable("frame"))
    feats = frame_features(usable)
    means = class_means(feats).select("label", "feature", F.col("mean").alias("class_mean"))
    return with_baseline(means, baseline).select(
        "label", "feature", "class_mean", "baseline_mean", "delta")
