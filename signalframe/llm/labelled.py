"""A bounded sample of labelled documents, to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` random documents with a label.

    The choice depends only on the ids, so it is the same in every run. Ids are
    drawn first, so that texts are not shuffled. Null ids and labels are left out.
    """
    ids = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
           .select("doc_id", F.col(label).cast("int").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")
