"""Jobs over raw signal samples (one row per sample of a signal variable).

The sample table is the largest input and one recording may hold a tenth
of all rows.  Every job here therefore (a) filters to the needed variables
before the first shuffle, (b) de-duplicates on the sample key, which
spreads a hot file over all tasks because the key includes the sample
index, and (c) aggregates per signal with map-side partial aggregation, so
a hot signal costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.config import FILE_BASELINE_LABEL
from signalframe.functions.labels import label_from_file_name
from signalframe.functions.numbers import nan_to_null
from signalframe.operators.compare import with_baseline
from signalframe.operators.quantiles import approx_quantiles, exact_quantiles

SAMPLE_KEY = ("source_file", "var_name", "sample_idx")
# Samples that a task holds at once when it looks for copies.
SAMPLES_PER_TASK = 1 << 20


def tasks_for(samples: DataFrame) -> int:
    """Partitions to deal a sample table over, so that a task needs no more memory for a longer one."""
    return max(samples.count() // SAMPLES_PER_TASK + 1, samples.sparkSession.sparkContext.defaultParallelism)


def signal_variable(var_names: Column) -> Column:
    """First variable name that is not a header (does not start with '__')."""
    return F.try_element_at(F.filter(var_names, lambda v: ~v.startswith("__")), F.lit(1))


def catalog(recordings: DataFrame) -> DataFrame:
    """Per catalogued file: name, chosen signal variable and label."""
    return recordings.select(
        "file_id", "file_name", signal_variable(F.col("var_names")).alias("signal_var"),
        label_from_file_name(F.col("file_name")).alias("label"))


def chosen_variables(recordings: DataFrame) -> DataFrame:
    """Per catalogued file name: the signal variable to ingest (if any) and the label.

    Where several recordings share a name, the first by ``file_id`` with a signal counts.
    """
    first = F.struct(F.col("signal_var").isNull(), "file_id")
    return catalog(recordings).groupBy(F.col("file_name").alias("source_file")).agg(
        F.min_by("signal_var", first).alias("var_name"), F.first("label").alias("label"))


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per (file, variable, index), NaN as NULL; copies count once."""
    dealt = samples.select(*SAMPLE_KEY, "value").repartition(tasks_for(samples), *SAMPLE_KEY)
    return dealt.dropDuplicates(list(SAMPLE_KEY)).select(
        *SAMPLE_KEY, nan_to_null(F.col("value")).alias("value"))


def ingest(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Samples of each catalogued file's signal variable, labelled by file name.

    The catalogue has one row per file; the join is left to adaptive
    execution, which broadcasts it when its measured size is small and
    otherwise splits skewed sample partitions of a shuffled join.
    """
    picked = samples.select(*SAMPLE_KEY, "value").join(
        chosen_variables(recordings), ["source_file", "var_name"])
    return picked.dropDuplicates(["source_file", "sample_idx"]).select(
        "source_file", "sample_idx", nan_to_null(F.col("value")).alias("value"), "label")


def files_without_signal(recordings: DataFrame) -> DataFrame:
    """Catalogued files that hold headers only and are skipped by the ingest."""
    return catalog(recordings).where(F.col("signal_var").isNull()).select("file_id", "file_name")


def uncatalogued_samples(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Sample rows per file name that is not in the catalogue."""
    names = recordings.select(F.col("file_name").alias("source_file"))
    return samples.select("source_file").join(names, "source_file", "left_anti").groupBy(
        "source_file").agg(F.count(F.lit(1)).alias("n_rows"))


def ingest_report(recordings: DataFrame, samples: DataFrame) -> DataFrame:
    """Per catalogued file: ingested variable, samples, missing and repeated rows."""
    cat = catalog(recordings)
    chosen = cat.where(F.col("signal_var").isNotNull()).select(
        F.col("file_name").alias("source_file"), F.col("signal_var").alias("var_name")).distinct()
    rows = samples.select(*SAMPLE_KEY, "value").join(chosen, ["source_file", "var_name"])
    missing = F.col("value").isNull() | F.isnan("value")
    per_sample = rows.groupBy("source_file", "var_name", "sample_idx").agg(
        F.count(F.lit(1)).alias("rows"), F.max(missing.cast("int")).alias("miss"))
    per_file = per_sample.groupBy("source_file", "var_name").agg(
        F.count(F.lit(1)).alias("n_samples"), F.sum("rows").alias("n_rows"),
        F.sum("miss").alias("n_missing"))
    out = cat.join(per_file, (cat.file_name == per_file.source_file)
                   & (cat.signal_var == per_file.var_name), "left")
    n_samples = F.coalesce(F.col("n_samples"), F.lit(0)).cast("long")
    status = (F.when(F.col("signal_var").isNull(), F.lit("no_signal"))
              .when(n_samples == 0, F.lit("no_samples")).otherwise(F.lit("ok")))
    return out.select(
        "file_id", "file_name", "signal_var", n_samples.alias("n_samples"),
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("long").alias("n_missing"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) - n_samples).cast("long").alias("n_repeated"),
        status.alias("status"))


def _moment_aggs(v: Column) -> list[Column]:
    return [
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.sum(v * v).alias("energy"),
        F.kurtosis(v).alias("kurtosis"), F.skewness(v).alias("skewness"),
    ]


def signal_statistics(samples: DataFrame) -> DataFrame:
    """Time-domain statistics per (file, variable) over distinct, present samples."""
    keys = ["source_file", "var_name"]
    vals = distinct_samples(samples)
    moments = vals.groupBy(*keys).agg(*_moment_aggs(F.col("value")))
    quart = exact_quantiles(vals.select(*keys, "value"), keys, "value",
                            [0.25, 0.5, 0.75], ["p25", "median", "p75"]).drop("n")
    out = moments.join(quart, keys, "left")
    n = F.col("n")
    return out.select(
        *keys, n.cast("long").alias("n"), "mean", "std", "min", "max", "median", "p25", "p75",
        (F.col("p75") - F.col("p25")).alias("iqr"),
        F.when(n > 0, F.sqrt(F.col("energy") / n)).alias("rms"),
        F.when(n > 0, F.col("energy")).alias("energy"),
        F.when(n > 0, F.col("energy") / n).alias("power"),
        "kurtosis", "skewness")


def approx_signal_quantiles(samples: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles per (file, variable)."""
    keys = ["source_file", "var_name"]
    vals = distinct_samples(samples)
    all_keys = vals.select(*keys).distinct()
    q = approx_quantiles(vals, keys, "value", [0.01, 0.5, 0.99], ["p01", "p50", "p99"],
                         relative_error)
    return all_keys.join(q, keys, "left").select(
        *keys, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "p01", "p50", "p99")


def class_baseline(recordings: DataFrame, samples: DataFrame,
                   baseline: str = FILE_BASELINE_LABEL) -> DataFrame:
    """Per file-name class: mean per-file rms, std and kurtosis, minus the healthy class."""
    ingested = ingest(recordings, samples)
    v = F.col("value")
    per_file = ingested.groupBy("source_file", "label").agg(
        F.count(v).alias("n"), F.sqrt(F.avg(v * v)).alias("rms"), F.stddev_pop(v).alias("std"),
        F.kurtosis(v).alias("kurtosis")).where(F.col("n") > 0)
    long = per_file.unpivot(["source_file", "label"], ["rms", "std", "kurtosis"], "statistic",
                            "value")
    per_class = long.groupBy("label", "statistic").agg(
        F.count("value").alias("n_files"), F.avg("value").alias("class_mean"))
    out = with_baseline(per_class, baseline, key="statistic")
    return out.select("label", "statistic", "n_files", "class_mean", "baseline_mean", "delta")
