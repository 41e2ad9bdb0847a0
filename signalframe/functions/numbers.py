"""Parsing numbers written as text.

A cell holds a number when, after trimming white space, it is a plain
decimal literal: an optional sign, digits with an optional point and
fraction (or a point and digits), and an optional exponent.  Everything
else - 'NaN', 'inf', 'n/a', decimal commas, empty text - is not a number.
Spark's own string-to-double cast is more lenient ('NaN', 'Infinity',
'1d'), so the literal is checked with a regular expression first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^\s+|\s+$"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_decimal_literal(c: Column) -> Column:
    """True when the trimmed text is a decimal literal, false otherwise."""
    return F.coalesce(trim_space(c).rlike(DECIMAL_LITERAL), F.lit(False))


def parse_decimal(c: Column) -> Column:
    """The text as a double when it is a decimal literal, else NULL."""
    return parse_trimmed(trim_space(c))


def parse_trimmed(t: Column) -> Column:
    """``parse_decimal`` for text already stripped of edge white space."""
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))


def cell_status(c: Column) -> Column:
    """Classify a text cell as 'null', 'blank', 'ok' or 'bad'."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(trim_space(c) == "", F.lit("blank"))
        .when(is_decimal_literal(c), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


def nan_to_null(c: Column) -> Column:
    """Turn NaN into NULL so that aggregates skip it."""
    return F.when(~F.isnan(c), c)
