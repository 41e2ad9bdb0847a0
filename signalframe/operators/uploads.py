"""Batch-scoring CSV uploads delivered as text lines.

Each upload is a header (line 0) and data lines of comma-separated
values.  Lines are cleaned (one trailing carriage return dropped), split
and checked with column expressions; per-upload verdicts are one grouped
aggregation over the lines, so an upload of any length is reduced
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.config import N_FEATURES
from signalframe.functions.numbers import DECIMAL_LITERAL, trim_space
from signalframe.operators.reshape import numbered

# Lines of an upload that one task ranks.
BLOCK_LINES = 100_000


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (without one trailing CR), ``blank`` and ``fields``."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return lines.select("upload_id", "line_no", text.alias("text")).select(
        "*", (trim_space(F.col("text")) == "").alias("blank"),
        F.split(F.col("text"), ",", -1).alias("fields"))


def numeric_fields(fields: F.Column) -> F.Column:
    """Each field trimmed, stripped of one pair of quotes, parsed (NULL if not a number)."""
    def parse(x):
        t = F.regexp_replace(x, r"^\s+|\s+$", "")
        u = F.when(t.rlike('^".*"$') & (F.length(t) >= 2),
                   F.substring(t, 2, 1 << 30).substr(F.lit(1), F.length(t) - 2)).otherwise(t)
        u = F.regexp_replace(u, r"^\s+|\s+$", "")
        return F.when(u.rlike(DECIMAL_LITERAL), u.try_cast("double"))
    return F.transform(fields, parse)


def upload_verdicts(lines: DataFrame, width: int = N_FEATURES) -> DataFrame:
    """Per upload: header width, data lines, status and reason."""
    c = clean_lines(lines)
    vals = numeric_fields(F.col("fields"))
    row_ok = (F.size("fields") == width) & F.forall(vals, lambda v: v.isNotNull())
    data = (F.col("line_no") > 0) & ~F.col("blank")
    agg = c.groupBy("upload_id").agg(
        F.max(F.when(F.col("line_no") == 0, F.size("fields"))).alias("n_columns"),
        F.count_if(data).alias("n_rows"),
        F.count_if(data & ~row_ok).alias("n_bad"))
    status = F.when((F.col("n_columns") == width) & (F.col("n_bad") == 0), "accepted").otherwise(
        "rejected")
    reason = (F.when(status == "accepted", F.lit(None).cast("string"))
              .when(F.coalesce(F.col("n_columns"), F.lit(-1)) != width, "wrong_width")
              .otherwise("bad_row"))
    return agg.select("upload_id", F.col("n_columns").cast("int").alias("n_columns"),
                      F.col("n_rows").cast("long").alias("n_rows"), status.alias("status"),
                      reason.alias("reason"))


def data_rows(lines: DataFrame) -> DataFrame:
    """Non-blank data lines with their 0-based position and parsed values.

    Lines are counted by block and ranked inside their block only, so no task holds an upload.
    """
    c = clean_lines(lines).where((F.col("line_no") > 0) & ~F.col("blank"))
    rows = numbered(c.select("upload_id", "line_no", "fields"), ["upload_id"],
                    F.floor(F.col("line_no") / BLOCK_LINES), ["line_no"], "row_index")
    return rows.select("upload_id", "row_index", numeric_fields(F.col("fields")).alias("features"))


def catalog_uploads(lines: DataFrame, n_names: int = 10, n_rows: int = 3) -> DataFrame:
    """Per upload: header width, its first names and the first non-blank data lines.

    The first data lines are a top-k per upload: the row-number filter is
    applied per task before the shuffle (window group limit), so only k lines
    per upload and task move.
    """
    c = clean_lines(lines)
    header = c.where(F.col("line_no") == 0).select(
        "upload_id", F.size("fields").cast("int").alias("n_columns"),
        F.slice("fields", 1, n_names).alias("first_columns"))
    data = c.where((F.col("line_no") > 0) & ~F.col("blank"))
    w = Window.partitionBy("upload_id").orderBy("line_no")
    firsts = data.select("upload_id", "line_no", "text", F.row_number().over(w).alias("k")).where(
        F.col("k") <= n_rows).groupBy("upload_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("rows"))
    ids = lines.select("upload_id").distinct()
    return ids.join(header, "upload_id", "left").join(firsts, "upload_id", "left").select(
        "upload_id", "n_columns", "first_columns",
        F.coalesce(F.transform("rows", lambda r: r["text"]), F.array().cast("array<string>"))
        .alias("first_rows"))
