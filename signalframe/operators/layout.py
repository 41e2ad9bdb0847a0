"""Profiles of tables of which nothing is known but the schema.

The label column is found by its name and the numeric columns by their type. All counts and
moments of a table come from one aggregation, whatever its width. Quartiles are exact, and no
task gathers the values of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.operators.quantiles import exact_quantiles

# Names that a label column goes by, the likeliest first; upper and lower case count.
LABEL_NAMES = ("label", "Label", "class", "fault")
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def label_column(schema: T.StructType) -> str | None:
    """Name of the column that holds the class of a row, if there is one."""
    return next((name for name in LABEL_NAMES if name in schema.names), None)


def numeric_columns(schema: T.StructType) -> list[str]:
    """Names of the integer, floating-point and decimal columns, in table order."""
    return [f.name for f in schema if isinstance(f.dataType, T.NumericType)]


def _missing(column: str, kind: T.DataType) -> str:
    floating = isinstance(kind, (T.FloatType, T.DoubleType))
    return f"({column} IS NULL OR isnan({column}))" if floating else f"({column} IS NULL)"


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: role, missing values, statistics and class balance.

    Missing are null and NaN. Statistics of numeric columns are over finite values: mean,
    sample standard deviation, smallest and largest value, and quartiles on a straight line
    between neighbours. Other columns have none. Only the label column has n_classes, its
    distinct values, and imbalance, the size of the largest class over that of the smallest.
    Rows count as often as they are stored.
    """
    fields, label, numeric = df.schema.fields, label_column(df.schema), numeric_columns(df.schema)
    # By position, so that names with dots or names that differ in case do no harm. Wide tables
    # take hundreds of expressions, which are parsed much faster than built one call at a time.
    data = df.toDF(*(f"c{i}" for i in range(len(fields))))
    numbers = [i for i, f in enumerate(fields) if f.name in numeric]
    finite = ["CAST(NULL AS DOUBLE)"] * len(fields)
    for i in numbers:
        v = f"CAST(c{i} AS DOUBLE)"
        finite[i] = f"CASE WHEN NOT isnan({v}) AND abs({v}) < double('inf') THEN {v} END"
    counted = data.selectExpr(
        *(f"{_missing(f'c{i}', f.dataType)} AS m{i}" for i, f in enumerate(fields)),
        *(f"{v} AS v{i}" for i, v in enumerate(finite))
    ).groupBy().agg(F.expr("count(1)").alias("n_rows"), *(F.expr(
        f"struct(count_if(m{i}) AS n_missing, avg(v{i}) AS mean, stddev_samp(v{i}) AS std, "
        f"min(v{i}) AS min, max(v{i}) AS max)").alias(f"c{i}") for i in range(len(fields))))
    about = F.array(*(F.expr(f"struct({i} AS place, {f.name == label} AS is_label, "
                             f"{f.name in numeric} AS is_numeric, c{i} AS about)")
                      for i, f in enumerate(fields)))
    names = F.array(*(F.lit(f.name) for f in fields))
    columns = counted.select("n_rows", F.inline(about)).withColumn("column_name", names[F.col("place")])
    if numeric:
        long = data.selectExpr("inline(array({}))".format(", ".join(
            f"struct({i} AS place, {finite[i]} AS value)" for i in numbers)))
        quartiles = exact_quantiles(long, ["place"], "value", list(QUARTILES.values()), list(QUARTILES))
        columns = columns.join(quartiles.drop("n"), "place", "left")
    else:
        columns = columns.select("*", *(F.lit(None).cast("double").alias(q) for q in QUARTILES))
    if label is None:
        columns = columns.select("*", F.lit(None).cast("long").alias("n_classes"),
                                 F.lit(None).cast("double").alias("imbalance"))
    else:
        at = df.schema.names.index(label)
        own = F.col(f"c{at}")
        classes = data.where(f"NOT {_missing(f'c{at}', fields[at].dataType)}").groupBy(
            own.cast("string") if isinstance(fields[at].dataType, T.MapType) else own).count()
        columns = columns.join(classes.agg(
            F.lit(at).alias("place"), F.count("count").alias("n_classes"),
            (F.max("count") / F.min("count")).alias("imbalance")), "place", "left")
    return columns.select(
        "column_name", "is_label", "is_numeric", "n_rows", "about.n_missing", "about.mean", "about.std",
        "about.min", "p25", "median", "p75", "about.max", "n_classes", "imbalance")
