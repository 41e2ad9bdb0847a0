"""Label jobs: exact codes, substring rules, normalised classes, file labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.labels import (
    exact_label, label_by_rules, label_from_file_name, normalize_label,
)
from signalframe.sources.feature_text import distinct_rows
from signalframe.sources.tables import read_table


def map_label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lookup of the known raw codes of every frame; others stay NULL."""
    frames = read_table(spark, tables_dir, "signal_frames").select("frame_id", "label_original")
    return frames.select("frame_id", "label_original",
                         exact_label(F.col("label_original")).alias("label_mapped"))


def rule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substring-rule class of every frame's raw label."""
    frames = read_table(spark, tables_dir, "signal_frames").select("frame_id", "label_original")
    return frames.select("frame_id", "label_original",
                         label_by_rules(F.col("label_original")).alias("label_rule"))


def normalized_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised class of every frame and of every distinct feature row."""
    frames = read_table(spark, tables_dir, "signal_frames").select(
        F.lit("frame").alias("source"), F.col("frame_id").alias("id"), "label_original")
    rows = distinct_rows(
        read_table(spark, tables_dir, "feature_rows").select("row_id", "label_original")
    ).select(F.lit("feature").alias("source"), F.col("row_id").alias("id"), "label_original")
    both = frames.unionByName(rows)
    return both.select("source", "id", "label_original",
                       normalize_label(F.col("label_original")).alias("label"))


def file_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of every catalogued signal file from its base name."""
    rec = read_table(spark, tables_dir, "recordings").select("file_id", "file_name")
    return rec.select("file_id", "file_name", label_from_file_name(F.col("file_name")).alias("label"))


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the label jobs return; tests compare the jobs with it.
_CODE_CASE = """CASE
    WHEN {c} IN ('Normal_0', 'Normal_1', 'Normal_2', 'Normal_3') THEN 'Normal'
    WHEN {c} IN ('IR_007_0', 'IR_007_1', 'IR_007_2', 'IR_007_3') THEN 'Inner_Race'
    WHEN {c} IN ('Ball_007_0', 'Ball_007_1', 'Ball_007_2', 'Ball_007_3') THEN 'Ball'
    WHEN {c} IN ('OR_007_6_0', 'OR_007_6_1', 'OR_007_6_2', 'OR_007_6_3') THEN 'Outer_Race'
  END"""
_RULE_CASE = """CASE
    WHEN {c} IS NULL THEN 'Unknown'
    WHEN contains(upper({c}), 'NORMAL') THEN 'Normal'
    WHEN contains(upper({c}), 'IR') OR contains(upper({c}), 'INNER') THEN 'Inner_Race'
    WHEN contains(upper({c}), 'BALL') OR contains(upper({c}), 'B_')
      OR contains(upper({c}), '_B_') THEN 'Ball'
    WHEN contains(upper({c}), 'OR') OR contains(upper({c}), 'OUTER') THEN 'Outer_Race'
    ELSE 'Unknown'
  END"""

MAP_LABEL_CODES_SQL = f"""
SELECT frame_id, label_original, {_CODE_CASE.format(c='label_original')} AS label_mapped
FROM signal_frames
"""

LABEL_BY_RULES_SQL = f"""
SELECT frame_id, label_original, {_RULE_CASE.format(c='label_original')} AS label_rule
FROM signal_frames
"""

NORMALIZE_LABELS_SQL = f"""
WITH raw AS (
  SELECT 'frame' AS source, frame_id AS id, label_original FROM signal_frames
  UNION ALL
  SELECT DISTINCT 'feature' AS source, row_id AS id, label_original FROM feature_rows
)
SELECT source, id, label_original,
  coalesce({_CODE_CASE.format(c='label_original')}, {_RULE_CASE.format(c='label_original')}) AS label
FROM raw
"""

FILE_LABELS_SQL = """
SELECT file_id, file_name,
  CASE WHEN contains(file_name, 'B0') THEN 'ball'
       WHEN contains(file_name, 'IR') THEN 'inner_race'
       WHEN contains(file_name, 'OR') THEN 'outer_race'
       ELSE 'normal' END AS label
FROM recordings
"""
