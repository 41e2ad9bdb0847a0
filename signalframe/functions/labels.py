"""Class labels from raw label text and from signal file names.

Frames and feature rows carry raw codes such as ``IR_007_1``.  The
normalised class is taken from an exact lookup of the sixteen known codes
and, when that fails, from ordered substring rules over the upper-cased
text.  Signal files are labelled from their base name with separate,
case-sensitive rules.  All rules are plain substring tests (``contains``),
never ``LIKE`` patterns, because ``_`` is a literal character here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalframe.config import (
    FILE_NAME_DEFAULT, FILE_NAME_RULES, LABEL_RULES, UNKNOWN, label_codes,
)


def _code_map() -> Column:
    pairs = []
    for code, cls in sorted(label_codes().items()):
        pairs += [F.lit(code), F.lit(cls)]
    return F.create_map(*pairs)


def exact_label(raw: Column) -> Column:
    """Class of an exactly matching known code; NULL for anything else."""
    return F.try_element_at(_code_map(), raw)


def label_by_rules(raw: Column) -> Column:
    """Class from ordered substring rules over the upper-cased text."""
    up = F.upper(raw)
    expr = None
    for patterns, cls in LABEL_RULES:
        cond = None
        for p in patterns:
            test = up.contains(p)
            cond = test if cond is None else (cond | test)
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return F.when(raw.isNull(), F.lit(UNKNOWN)).otherwise(expr.otherwise(F.lit(UNKNOWN)))


def normalize_label(raw: Column) -> Column:
    """Exact lookup first, substring rules for whatever it leaves unmapped."""
    return F.coalesce(exact_label(raw), label_by_rules(raw))


def label_from_file_name(name: Column) -> Column:
    """Case-sensitive first-match label of a signal file's base name."""
    expr = None
    for pattern, label in FILE_NAME_RULES:
        cond = name.contains(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(FILE_NAME_DEFAULT))
