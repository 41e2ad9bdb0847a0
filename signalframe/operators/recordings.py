"""Frames and condition indicators straight from recorded signals.

A signal is cut into windows of ``WINDOW`` samples. Samples are shuffled once, by file and window,
which spreads a long recording over many tasks; everything else works on whole windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.operators.signals import chosen_variables, tasks_for

WINDOW = 1024
WIDTH = 32


def catalogued_once(recordings: DataFrame) -> DataFrame:
    """One recording per file name: the one with the smallest ``file_id``."""
    row = F.struct(*recordings.columns)
    return recordings.groupBy("file_name").agg(F.min_by(row, "file_id").alias("r")).select("r.*")


def signal_windows(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """(source_file, label, frame_idx, places, values) of every window that holds a sample.

    ``places`` are positions within the window in ascending order. A value that is null, NaN or
    infinite is null. Copies of a sample count once.
    """
    value = F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value"))
    placed = samples.join(chosen_variables(catalogued_once(recordings)), ["source_file", "var_name"]).select(
        "source_file", "label", F.floor(F.col("sample_idx") / WINDOW).alias("frame_idx"),
        (F.col("sample_idx") % WINDOW).cast("int").alias("place"), value.alias("value"))
    # A file has one label. As part of the key it leaves only numbers to aggregate, which needs no sort.
    key = ["source_file", "label", "frame_idx"]
    grouped = placed.repartition(tasks_for(samples), *key).dropDuplicates([*key, "place"]).groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("place", "value"))).alias("s"))
    # Spark would take a plain s.value out of the structs again at every use; transform runs once.
    return grouped.selectExpr("source_file", "label", "frame_idx", "transform(s, x -> x.place) AS places",
                              "transform(s, x -> x.value) AS values")


def _filled(values: str) -> str:
    """The array with missing values put on the straight line between their neighbours."""
    before, after = (f"{pick}(filter(known, k -> k {side} i))" for pick, side in (
        ("array_max", "<"), ("array_min", ">")))
    line = (f"CASE WHEN n.a IS NULL THEN {values}[n.b] WHEN n.b IS NULL THEN {values}[n.a] "
            f"ELSE {values}[n.a] + ({values}[n.b] - {values}[n.a]) * (i - n.a) / (n.b - n.a) END")
    return (f"transform({values}, (v, i) -> CASE WHEN v IS NOT NULL THEN v ELSE "
            f"transform(array(struct({before} AS a, {after} AS b)), n -> {line})[0] END)")


def complete_windows(windows: DataFrame) -> DataFrame:
    """Windows with all positions and at least one value, their missing values filled."""
    # Iterates over the array itself: an array looked up inside a lambda may be built anew each time.
    known = F.expr("filter(transform(values, (v, i) -> IF(v IS NULL, NULL, i)), i -> i IS NOT NULL)")
    full = windows.where(F.size("places") == WINDOW).withColumn("known", known).where("size(known) > 0")
    return full.select("source_file", "label", "frame_idx", F.expr(_filled("values")).alias("values"))


def recording_frames(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Every complete window of the ingested signals as a frame of ``WIDTH`` columns, filled row by row."""
    rows = "array({})".format(", ".join(f"slice(values, {i + 1}, {WIDTH})" for i in range(0, WINDOW, WIDTH)))
    return complete_windows(signal_windows(recordings, samples)).select(
        "source_file", "frame_idx", F.expr(rows).alias("frame"), F.col("label").alias("label_original"))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def power_spectrum(windows: pa.Array) -> pa.Array:
    """Squared magnitude of the Fourier transform of each window, from the first frequency above 0."""
    x = windows.flatten().to_numpy(zero_copy_only=False).reshape(len(windows), -1)
    # Taking off the first value changes only frequency 0, and makes a constant window exactly 0.
    power = np.abs(np.fft.rfft(x - x[:, :1]))[:, 1:] ** 2
    ends = np.arange(len(power) + 1, dtype=np.int32) * power.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(power.ravel()))


def mean_spectra(windows: DataFrame, *groups: str) -> DataFrame:
    """(groups, bin, power): the mean power spectrum of the complete windows of each group.

    ``bin`` k stands for the frequency k / ``WINDOW`` of the sample rate, from 1 to half of it.
    """
    return (windows.select(*groups, F.posexplode(power_spectrum("values")).alias("bin", "power"))
            .groupBy(*groups, (F.col("bin") + 1).alias("bin")).agg(F.avg("power").alias("power")))


def vibration_indicators(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Shape of each recording's signal and centre, RMS and peak frequency of its mean spectrum.

    Files without a finite sample are left out. The factors are null for a signal that is 0
    throughout; the frequencies without a complete window or a sample rate, and if all windows are constant.
    """
    windows = signal_windows(recordings, samples)
    total = "aggregate(values, 0D, (a, v) -> a + coalesce({}, 0D))"
    levels = windows.selectExpr(
        "source_file", "size(filter(values, v -> v IS NOT NULL)) AS n", "array_max(values) AS high",
        "array_min(values) AS low", f"{total.format('abs(v)')} AS sum", f"{total.format('v * v')} AS squares"
    ).groupBy("source_file").agg(
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("n").alias("n"),
        F.sum("sum").alias("sum"), F.sum("squares").alias("squares")
    ).where("n > 0").selectExpr(
        "source_file", "high - low AS peak_to_peak", "greatest(abs(high), abs(low)) AS peak",
        "sum / n AS mean", "sqrt(squares / n) AS rms")
    rates = catalogued_once(recordings).select(F.col("file_name").alias("source_file"), "sample_rate_hz")
    f, p = F.col("bin"), F.col("power")
    spectra = mean_spectra(complete_windows(windows), "source_file").groupBy("source_file").agg(
        F.sum(p).alias("total"), (F.sum(f * p)).alias("first"), F.sum(f * f * p).alias("second"),
        F.max_by("bin", F.struct("power", -f)).alias("top")).where("total > 0")
    unit = F.col("sample_rate_hz") / WINDOW
    share = lambda a, b: F.when(F.col("peak") > 0, F.col(a) / F.col(b))
    return levels.join(rates, "source_file").join(spectra, "source_file", "left").select(
        F.col("source_file").alias("file_name"), "peak_to_peak", share("peak", "rms").alias("crest_factor"),
        share("rms", "mean").alias("shape_factor"), share("peak", "mean").alias("impulse_factor"),
        (unit * F.col("first") / F.col("total")).alias("frequency_center"),
        (unit * F.sqrt(F.col("second") / F.col("total"))).alias("rms_frequency"),
        (unit * F.col("top")).alias("peak_frequency"))
