"""Validation of scoring request bodies.

A valid body is one JSON object whose ``features`` member is an array of
exactly nineteen finite numbers.  JSON tokens ``NaN`` and ``Infinity`` are
accepted by the parser and then rejected as elements, which is the rule
the service applies.  Spark's JSON functions cannot tell a quoted number
from a number, or ``NaN`` from a parse error, so this one check runs as an
Arrow-batched pandas UDF; everything around it stays in Spark.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.config import N_FEATURES

RESULT_TYPE = T.StructType([
    T.StructField("n_features", T.IntegerType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])


def check_body(body: str | None, width: int = N_FEATURES) -> tuple[int | None, str, list | None]:
    """(array length or None, error code, parsed features or None) for one body."""
    if body is None or not body.strip():
        return None, "no_body", None
    try:
        obj = json.loads(body, parse_int=float)  # very long integers become infinite
    except (ValueError, RecursionError):
        return None, "bad_json", None
    if not isinstance(obj, dict):
        return None, "bad_json", None
    if "features" not in obj:
        return None, "no_features", None
    feats = obj["features"]
    if not isinstance(feats, list):
        return None, "not_array", None
    n = len(feats)
    for v in feats:
        if isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(v):
            return n, "bad_element", None
    if n != width:
        return n, "wrong_width", None
    return n, "ok", [float(v) for v in feats]


@F.pandas_udf(RESULT_TYPE)
def _validate(bodies: pd.Series) -> pd.DataFrame:
    out = [check_body(b) for b in bodies]
    return pd.DataFrame({
        "n_features": pd.array([o[0] for o in out], dtype="Int32"),
        "error_code": [o[1] for o in out],
        "features": [o[2] for o in out],
    })


def validate_body(body: Column) -> Column:
    """Struct of n_features, error_code ('ok' or the first failing rule) and features."""
    return _validate(body)
