"""From raw documents to training batches, in five stages.

Each stage takes the documents that the one before it kept, and its result is written as
Parquet and read again, so a stage can be repeated alone and lost executors cost little.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.decontamination import find_passages, is_contaminated
from signalframe.llm.packing import pack_texts
from signalframe.llm.quality_rules import passes, quality_ledger
from signalframe.llm.repeated_text import remove_repeated_text, whole_characters
from signalframe.llm.simhash import near_duplicates
from signalframe.session import work_dir
from signalframe.sources.tables import table_path


# Shortest repeated string that is cut, in bytes: about the length of 50 short words. The second number is
# the length of the strings by which candidates meet.
REPEATED = (150, 50)


def _beside(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with all columns of ``docs`` packed in ``input``.

    What an operator adds can then not replace a column that the documents have already.
    """
    columns = (F.col(f"`{c.replace('`', '``')}`") for c in docs.columns)
    return docs.select("doc_id", "text", F.struct(*columns).alias("input"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_ledger(_beside(docs)).where(passes("v1")).select("input.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates.

    Exactly one row of a group stays, also where doc_ids are null or repeated.
    """
    numbered = _beside(docs).withColumn("row_number", F.monotonically_increasing_id())
    groups = near_duplicates(numbered.select(
        F.struct("doc_id", "row_number").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select("doc_id.row_number")
    return numbered.join(first, "row_number", "left_semi").select("input.*")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the long strings that the corpus repeats."""
    # Only here is text left out of the packed columns, as it would be shuffled twice.
    others = [c for c in docs.columns if c != "text"]
    packed = _beside(docs).withColumn("input", F.col("input").dropFields("text"))
    was_cut = F.col("repeats.n_removed") > 0
    text = F.when(was_cut, whole_characters("repeats.kept")).otherwise(F.col("text"))
    cut = remove_repeated_text(packed, *REPEATED).withColumn("text", text)
    value = {c: F.col("input")[c] for c in others} | {"text": F.col("text")}
    if "n_chars" in value:
        kind = docs.schema["n_chars"].dataType
        value["n_chars"] = F.when(was_cut, F.length("text").cast(kind)).otherwise(value["n_chars"])
    return cut.select(*(value[c].alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not quote the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_passages(_beside(docs), benchmark).where(~is_contaminated()).select("input.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The batch of each document."""
    return pack_texts(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
