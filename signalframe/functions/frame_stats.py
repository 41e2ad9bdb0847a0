"""The nineteen statistics of a 2-D frame, computed with array functions.

A frame is ``array<array<double>>`` (rows of values).  Everything here is a
higher-order array expression evaluated row by row inside generated code,
so featurising needs no shuffle and no Python.  Intermediate arrays (the
flattened values, their sorted copy, row and column means) are staged in
separate projections so each is computed once per frame.

Definitions, with x the frame flattened row by row and n = size(x):
mean; std (population); max; min; median, p25, p75 (linear interpolation of
sorted x at 0-based position q(n-1)); rms = sqrt(mean(x^2)); kurtosis =
m4/m2^2 - 3 and skewness = m3/m2^1.5 with central moments m_k (NULL when
m2 = 0); iqr = p75 - p25; energy = sum(x^2); power = energy / n;
spectral_* = mean, population std and max of the row means; temporal_* the
same of the column means.  A null or empty frame, an empty row, or any NULL
or NaN value makes all nineteen NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.config import FEATURES

_TMP = "__fs_"


def _t(name: str) -> str:
    return _TMP + name


def frame_is_usable(frame: str = "frame") -> F.Column:
    """True for a non-empty frame whose rows are non-empty and hold no NULL or NaN."""
    return F.expr(
        f"{frame} IS NOT NULL AND size({frame}) > 0 "
        f"AND NOT exists({frame}, r -> r IS NULL OR size(r) = 0 "
        f"OR exists(r, v -> v IS NULL OR isnan(v)))"
    )


def _interpolate(sorted_col: str, n_col: str, q: float) -> str:
    pos = f"({q}D * ({n_col} - 1))"
    lo = f"CAST(floor({pos}) AS INT)"
    a = f"element_at({sorted_col}, {lo} + 1)"
    b = f"element_at({sorted_col}, least({lo} + 2, {n_col}))"
    return f"({a} + ({b} - {a}) * ({pos} - {lo}))"


def _array_mean(arr: str) -> str:
    return f"(aggregate({arr}, 0D, (a, v) -> a + v) / size({arr}))"


def _array_pop_std(arr: str, mean_col: str) -> str:
    return (f"sqrt(aggregate({arr}, 0D, (a, v) -> a + (v - {mean_col}) * (v - {mean_col}))"
            f" / size({arr}))")


def with_frame_statistics(df: DataFrame, frame: str = "frame",
                          drop_frame: bool = True) -> DataFrame:
    """Add the nineteen statistics of ``frame`` as double columns."""
    keep = [c for c in df.columns if not (drop_frame and c == frame)]
    x, s, n = _t("x"), _t("s"), _t("n")
    rm, cm, mu, en, mom = _t("row_means"), _t("col_means"), _t("mu"), _t("energy"), _t("m")
    ok = _t("usable")

    stage0 = df.select(*keep, F.col(frame).alias(_t("frame")), frame_is_usable(frame).alias(ok))
    fr = _t("frame")
    stage1 = stage0.select(
        *keep,
        F.when(F.col(ok), F.flatten(F.col(fr))).alias(x),
        F.when(F.col(ok), F.expr(
            f"transform({fr}, r -> aggregate(r, 0D, (a, v) -> a + v) / size(r))"
        )).alias(rm),
        F.when(F.col(ok), F.expr(
            f"transform(sequence(1, array_max(transform({fr}, r -> size(r)))), "
            f"j -> aggregate({fr}, named_struct('s', 0D, 'c', 0), "
            f"(acc, r) -> CASE WHEN j <= size(r) "
            f"THEN named_struct('s', acc.s + element_at(r, j), 'c', acc.c + 1) "
            f"ELSE acc END, acc -> acc.s / acc.c))"
        )).alias(cm),
    )
    stage2 = stage1.select(
        *keep, rm, cm, x,
        F.sort_array(x).alias(s),
        F.size(x).alias(n),
        F.expr(_array_mean(x)).alias(mu),
        F.expr(f"aggregate({x}, 0D, (a, v) -> a + v * v)").alias(en),
        F.expr(_array_mean(rm)).alias(_t("spectral_mean")),
        F.expr(_array_mean(cm)).alias(_t("temporal_mean")),
    )
    stage3 = stage2.select(
        *keep, s, n, mu, en, _t("spectral_mean"), _t("temporal_mean"),
        F.expr(
            f"aggregate({x}, named_struct('m2', 0D, 'm3', 0D, 'm4', 0D), "
            f"(acc, v) -> named_struct("
            f"'m2', acc.m2 + (v - {mu}) * (v - {mu}), "
            f"'m3', acc.m3 + (v - {mu}) * (v - {mu}) * (v - {mu}), "
            f"'m4', acc.m4 + (v - {mu}) * (v - {mu}) * (v - {mu}) * (v - {mu})), "
            f"acc -> named_struct('m2', acc.m2 / {n}, 'm3', acc.m3 / {n}, "
            f"'m4', acc.m4 / {n}))"
        ).alias(mom),
        F.expr(_array_pop_std(rm, _t("spectral_mean"))).alias(_t("spectral_std")),
        F.expr(f"array_max({rm})").alias(_t("spectral_max")),
        F.expr(_array_pop_std(cm, _t("temporal_mean"))).alias(_t("temporal_std")),
        F.expr(f"array_max({cm})").alias(_t("temporal_max")),
    )
    # A constant frame has exactly zero spread, whatever rounding says.
    const = f"(element_at({s}, 1) = element_at({s}, {n}))"
    m2 = f"(CASE WHEN {const} THEN 0D ELSE {mom}.m2 END)"
    m3, m4 = f"{mom}.m3", f"{mom}.m4"
    p25, p75 = F.expr(_interpolate(s, n, 0.25)), F.expr(_interpolate(s, n, 0.75))
    exprs = {
        "mean": F.col(mu),
        "std": F.expr(f"sqrt({m2})"),
        "max": F.expr(f"element_at({s}, {n})"),
        "min": F.expr(f"element_at({s}, 1)"),
        "median": F.expr(_interpolate(s, n, 0.5)),
        "rms": F.expr(f"sqrt({en} / {n})"),
        "kurtosis": F.expr(f"CASE WHEN {m2} = 0 THEN NULL ELSE {m4} / ({m2} * {m2}) - 3 END"),
        "skewness": F.expr(f"CASE WHEN {m2} = 0 THEN NULL ELSE {m3} / pow({m2}, 1.5) END"),
        "p25": p25,
        "p75": p75,
        "iqr": p75 - p25,
        "energy": F.col(en),
        "power": F.expr(f"{en} / {n}"),
        "spectral_mean": F.col(_t("spectral_mean")),
        "spectral_std": F.col(_t("spectral_std")),
        "spectral_max": F.col(_t("spectral_max")),
        "temporal_mean": F.col(_t("temporal_mean")),
        "temporal_std": F.col(_t("temporal_std")),
        "temporal_max": F.col(_t("temporal_max")),
    }
    return stage3.select(*keep, *[exprs[f].cast("double").alias(f) for f in FEATURES])
