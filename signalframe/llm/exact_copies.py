"""Exact copies among texts, found by naming their blocks.

Texts count as equal if they are the same after all ASCII white space is deleted. Instead of
trusting a hash, the job gives each such text one integer that only equal texts share:

1. A text of which nobody shares the length and the first ``BLOCK`` bytes has no copy.
2. The others are cut into blocks of ``BLOCK`` bytes. The distinct blocks are sorted, and each
   gets an integer name.
3. Neighbouring names form pairs, and the distinct pairs are sorted and named the same way.
   This repeats until one name is left of each text. Texts of the same length take the same
   number of steps, so length and name together identify a text without any collision.

Names meet in joins on blocks and pairs. Counts are combined before they are shuffled. They are
joined back on another column than they were grouped by, so that the join has a shuffle of its
own, which adaptive execution splits where very many texts share a block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.session import checkpoint_dir
from signalframe.sources.tables import table_path

BLOCK = 256
WHITE_SPACE = " \t\n\v\f\r"


def without_space(text: str) -> Column:
    """The text of a column without its ASCII white space; null becomes empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def _name(pieces: DataFrame, *content: str) -> DataFrame:
    """Replace the ``content`` columns by ``name``: equal content, equal integer."""
    names = pieces.select(*content).distinct().sort(*content).withColumn(
        "name", F.monotonically_increasing_id())
    return pieces.join(names, list(content)).drop(*content).checkpoint()


def _identities(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """(row, n_bytes, name) of the candidates; equal texts agree in n_bytes and name."""
    most = candidates.agg(F.max("n_bytes")).first()[0]
    if most is None:
        return candidates.withColumn("name", F.lit(0).cast("long"))
    blocks = F.expr(f"transform(sequence(0, greatest(n_bytes - 1, 0) div {BLOCK}), "
                    f"i -> substring(bytes, int(i * {BLOCK} + 1), {BLOCK}))")
    pieces = (
        docs.join(candidates, "row")
        .select("row", "n_bytes", without_space("text").cast("binary").alias("bytes"))
        .select("row", "n_bytes", F.posexplode(blocks).alias("place", "block"))
        .withColumn("left", F.floor(F.greatest(F.col("n_bytes") - 1, F.lit(0)) / BLOCK) + 1)
    )
    names, left, finished = _name(pieces, "block"), (most - 1) // BLOCK + 1, []
    while left > 1:
        finished.append(names.where("left = 1"))
        own = F.col("place") % 2
        pairs = names.where("left > 1").groupBy(
            "row", "n_bytes", F.floor((F.col("left") + 1) / 2).alias("left"),
            F.floor(F.col("place") / 2).alias("place")
        ).agg(F.max(F.when(own == 0, F.col("name"))).alias("first"),
              F.coalesce(F.max(F.when(own == 1, F.col("name"))), F.lit(-1)).alias("second"))
        names, left = _name(pairs, "first", "second"), (left + 1) // 2
    return reduce(DataFrame.unionByName, finished, names).select("row", "n_bytes", "name")


def exact_copies(docs: DataFrame) -> DataFrame:
    """The group of equal texts that each row of ``docs(doc_id, text)`` belongs to.

    Of equal texts the row with the most characters in its original text stays, then the one
    with the smallest doc_id. Returns one row per input row: doc_id, keep_id (doc_id of the row
    that stays), group_size, kept and text_sha256 (of the text without white space).

    Null, empty and blank texts are all equal. Repeated rows are copies of each other, and one
    of them stays. A null doc_id counts as the largest. Other columns are not used. The texts
    are read twice, so ``docs`` must give the same rows in the same order each time, as a
    stored table does.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = (
        docs.select("row", "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
                    without_space("text").alias("text"))
        .select("row", "doc_id", "n_chars", F.sha2("text", 256).alias("text_sha256"),
                F.octet_length("text").alias("n_bytes"),
                F.substring(F.col("text").cast("binary"), 1, BLOCK).alias("head"))
        .checkpoint()
    )
    # A collision of this hash only means that a text without copies is named too.
    start = F.xxhash64("n_bytes", "head").alias("start")
    shared = rows.groupBy("n_bytes", "head").count().where("count > 1").select(start)
    candidates = rows.select("row", "n_bytes", start).join(shared, "start", "left_semi").select(
        "row", "n_bytes").checkpoint()
    members = _identities(docs.select("row", "text"), candidates).join(
        rows.select("row", "doc_id", "n_chars"), "row")
    identity = F.struct("n_bytes", "name").alias("identity")
    first = F.struct((-F.col("n_chars")).alias("n"), F.isnull("doc_id").alias("no_id"), "doc_id", "row")
    groups = members.groupBy("n_bytes", "name").agg(
        F.count("*").alias("size"), F.min(first).alias("keep")).select(identity, "size", "keep")
    grouped = members.select("row", identity).join(groups, "identity").select("row", "size", "keep")
    return rows.join(grouped, "row", "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_copies(spark.read.parquet(table_path(tables_dir, "documents")))
