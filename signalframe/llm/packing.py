"""Training batches with little padding: optimal length buckets.

Texts of a batch are padded to a common length. Texts are therefore sorted into buckets
by token count, and each is padded to its bucket's longest length. Dynamic programming over
the histogram of all lengths finds the borders that need the fewest padding tokens.
Inside a bucket, as many texts form a batch as the token budget allows.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalframe.llm.token_counts import PIECE
from signalframe.session import checkpoint_dir
from signalframe.sources.tables import table_path

# Texts of a bucket that one task numbers.
SLOT_ROWS = 100_000


def bucket_lengths(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """The padded lengths of at most ``n_buckets`` buckets with the least padding in all.

    ``histogram`` maps a length to its number of texts. With lengths sorted, ending a
    bucket at length i costs length_i * (texts up to i - texts up to its start). That
    is a line in length_i for each possible start, so the best start is found on the
    lower hull of these lines, in one sweep per bucket.
    """
    lengths = sorted(histogram)
    upto = [0]
    for length in lengths:
        upto.append(upto[-1] + histogram[length])
    best = [0] + [None] * len(lengths)
    starts = []
    for _ in range(min(n_buckets, len(lengths))):
        hull: list[int] = []
        at, new, start = 0, [None] * len(best), [0] * len(best)

        def worse(a, b, c):
            """Whether line b is nowhere below both a and c."""
            return ((best[c] - best[a]) * (upto[b] - upto[a])
                    <= (best[b] - best[a]) * (upto[c] - upto[a]))

        for i, length in enumerate(lengths, 1):
            if best[i - 1] is not None:
                while len(hull) > 1 and worse(hull[-2], hull[-1], i - 1):
                    hull.pop()
                hull.append(i - 1)
            if not hull:
                continue
            at = min(at, len(hull) - 1)
            cost = lambda j: best[j] + length * (upto[i] - upto[j])
            while at + 1 < len(hull) and cost(hull[at + 1]) <= cost(hull[at]):
                at += 1
            new[i], start[i] = cost(hull[at]), hull[at]
        starts.append(start)
        best = new
    borders, i = [], len(lengths)
    for start in reversed(starts):
        borders.append(lengths[i - 1])
        i = start[i]
    return sorted(borders)


def length_batches(docs: DataFrame, n_buckets: int = 16, batch_tokens: int = 1 << 16) -> DataFrame:
    """Put the texts of ``docs(doc_id, n_tokens)`` into batches.

    Returns doc_id, n_tokens, padded_length and batch, which counts from 0 within each
    padded_length. A batch holds at most ``batch_tokens`` tokens with padding; a text
    longer than that forms a batch alone.

    Every row is placed once, with null and repeated doc_ids as they are. A null
    length counts as 0. Such empty texts go to the bucket of the shortest ones.
    """
    checkpoint_dir(docs.sparkSession)
    # Counting tokens is dear, so it is done once for both passes.
    docs = docs.select("doc_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens")).checkpoint()
    # As many rows as there are different lengths.
    histogram = {r["n_tokens"]: r["count"] for r in docs.groupBy("n_tokens").count().toLocalIterator()}
    borders = bucket_lengths(histogram, n_buckets) or [0]
    padded = F.array_min(F.filter(
        F.array(*(F.lit(b).cast("long") for b in borders)), lambda b: b >= F.col("n_tokens")))
    slots = sum(histogram.values()) // SLOT_ROWS + 1
    placed = docs.withColumn("padded_length", padded).withColumn(
        "slot", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(slots)))

    # Number a bucket's texts in many tasks: by slot, from where the slots before it end.
    before = Window.partitionBy("padded_length").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = placed.groupBy("padded_length", "slot").count().select(
        "padded_length", "slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    own = Window.partitionBy("padded_length", "slot").orderBy("n_tokens", "doc_id")
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(F.lit(1), "padded_length")))
    return (
        placed.withColumn("number", F.row_number().over(own) - 1)
        .join(offsets, ["padded_length", "slot"])
        .select("doc_id", "n_tokens", "padded_length",
                F.floor((F.col("offset") + F.col("number")) / room).alias("batch"))
    )


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PIECE.pattern, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in pairs})


def token_length(spark: SparkSession, text: str, rank_file: str | None = None) -> Column:
    """Tokens of a text column, 0 for null; strings of special tokens count as plain text.

    ``rank_file`` is read once, on the driver. It defaults to byte_bpe_50k.tiktoken in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = _encoding(shared.value).encode_ordinary
        return pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int64())

    return count(text)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Batches for the texts of ``docs(doc_id, text)``, by their token counts."""
    return length_batches(docs.select("doc_id", token_length(docs.sparkSession, "text").alias("n_tokens")))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training batches of all documents."""
    return pack_texts(spark.read.parquet(table_path(tables_dir, "documents")))
