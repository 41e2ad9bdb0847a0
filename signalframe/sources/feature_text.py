"""The feature table as delivered in text form, and its typed version.

``feature_rows`` has a key, nineteen text cells, a raw label and a free-text
note.  Whole rows are sometimes delivered twice as exact copies, so the key
alone identifies a row: de-duplicating on ``row_id`` hashes one long
instead of comparing every text column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.config import FEATURES
from signalframe.functions.labels import normalize_label
from signalframe.functions.numbers import cell_status, parse_trimmed, trim_space

KEY = "row_id"


def distinct_rows(raw: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key; rows sharing a key are exact copies."""
    return raw.dropDuplicates([key])


def typed_features(raw: DataFrame, key: str = KEY,
                   carry: tuple[str, ...] = ("label_original", "fault")) -> DataFrame:
    """Parse the nineteen text cells into doubles, one row per key.

    Cells that are not plain decimal literals become NULL; no row is
    dropped.  ``carry`` columns pass through unchanged.
    """
    cols = [c for c in carry if c in raw.columns]
    # Trim each cell once in its own projection, then test and cast it. Copies go afterwards,
    # so that numbers are shuffled and not their text.
    trimmed = raw.select(F.col(key), *[trim_space(F.col(f)).alias(f) for f in FEATURES],
                         *[F.col(c) for c in cols])
    return distinct_rows(trimmed.select(
        F.col(key), *[parse_trimmed(F.col(f)).alias(f) for f in FEATURES],
        *[F.col(c) for c in cols],
    ), key)


def labelled_features(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Typed features with the normalised class in ``label``."""
    typed = typed_features(raw, key, carry=("label_original",))
    return typed.withColumn("label", normalize_label(F.col("label_original")))


def complete_rows(df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Rows whose features are all present; labels are not checked."""
    return df.na.drop(how="any", subset=list(features))


def cell_errors(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Per feature column: counts of null, blank, non-numeric and numeric cells.

    One aggregation pass over the distinct rows computes all 76 counts; the
    single result row is then unpivoted to one row per feature.
    """
    rows = distinct_rows(raw.select(key, *FEATURES), key)
    kinds = ("null", "blank", "bad", "ok")
    aggs = []
    for f in FEATURES:
        st = cell_status(F.col(f))
        for k in kinds:
            aggs.append(F.count_if(st == k).alias(f"{f}__{k}"))
    wide = rows.agg(*aggs)
    stack = ", ".join(
        f"'{f}', " + ", ".join(f"`{f}__{k}`" for k in kinds) for f in FEATURES
    )
    return wide.selectExpr(
        f"stack({len(FEATURES)}, {stack}) AS (feature, n_null, n_blank, n_bad, n_ok)"
    )
