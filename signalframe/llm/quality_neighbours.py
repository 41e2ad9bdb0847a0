"""Text quality by vote of the nearest labelled texts.

Texts become short latent-semantic vectors: counts of terms, weighted by how rare a term is
in the corpus, and projected on the main directions of a labelled sample. The
sample's vectors are broadcast. Each document is compared with all of them, in blocks of
exact cosine products, and its nearest neighbours vote with their similarity.

Quality shows in form more than in topic, so the terms describe form: runs of three
character classes, and words that repeat earlier words of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.labelled import labelled_sample
from signalframe.llm.words import (
    NOT_SPACE, TextSlice, gram_fits, gram_hashes, mix, split_words, text_slices,
)
from signalframe.sources.tables import table_path

SAMPLE_ROWS = 6000
DIMENSIONS = 48
NEIGHBOURS = 25

# Character classes: letters of either case, digits, line ends, other white space, bytes of
# non-ASCII characters, and each kind of punctuation that marks a different sort of junk.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n\r",
            " \t\x0b\x0c", ".,;:!?", "'\"()-", "|", "<>{}[]=/\\", "#*$%&@^~_+`"]
N_CLASSES = len(_CLASSES) + 1
_CLASS = np.full(256, len(_CLASSES), dtype=np.int64)
for _k, _members in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _members]] = _k

REPEATED_RUNS = (1, 2, 3, 5)
N_TERMS = N_CLASSES ** 3 + 2 * len(REPEATED_RUNS)


def _form_counts(part: TextSlice) -> np.ndarray:
    """Term counts, a row per text of the slice."""
    n = len(part)
    counts = np.zeros((n, N_TERMS))
    kinds = _CLASS[part.data]
    if len(kinds) > 2:
        runs = (kinds[:-2] * N_CLASSES + kinds[1:-1]) * N_CLASSES + kinds[2:]
        text = np.repeat(np.arange(n), np.diff(part.offsets))
        same = text[:-2] == text[2:]
        cells = np.bincount(text[:-2][same] * N_CLASSES ** 3 + runs[same], minlength=n * N_CLASSES ** 3)
        counts[:, :N_CLASSES ** 3] = cells.reshape(n, -1)
    words = split_words(part, NOT_SPACE)
    hashes, text = words.hashes(), words.text_of_word()
    for k, size in enumerate(REPEATED_RUNS):
        fits = gram_fits(words, size)
        own = text[:len(fits)][fits]
        keys = mix(gram_hashes(hashes, size)[fits] + own.astype(np.uint64))
        first = np.unique(keys, return_index=True)[1]
        total = np.bincount(own, minlength=n)
        new = np.bincount(own[first], minlength=n)
        counts[:, N_CLASSES ** 3 + 2 * k] = 3 * (total - new)
        counts[:, N_CLASSES ** 3 + 2 * k + 1] = 3 * new
    return counts


def _slices(texts: pa.Array):
    """Slices of few enough texts for a dense row of counts each."""
    for i in range(0, len(texts), 256):
        for part in text_slices(texts.slice(i, 256)):
            yield part


@dataclass
class NeighbourModel:
    weights: np.ndarray      # of each term
    directions: np.ndarray   # terms x dimensions
    vectors: np.ndarray      # labelled texts x dimensions, each of length 1
    labels: np.ndarray

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return np.sqrt(counts / total) * self.weights

    def place(self, counts: np.ndarray) -> np.ndarray:
        vectors = self.weigh(counts) @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among each text's nearest neighbours.

        All labelled texts as near as the last neighbour vote too, so row order does not matter.
        A text without terms is judged by the labelled texts without terms, or by all if there are none.
        """
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        placed = self.place(counts)
        cosine = placed @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        last = -np.partition(-cosine, k - 1, axis=1)[:, k - 1]
        # Equal texts may differ in the last digits, depending on where they stand in the matrix.
        text, near = np.nonzero(cosine >= last[:, None] - 1e-9)
        # Relative to the nearest of them, so that the votes differ where all are close.
        weight = np.exp((cosine[text, near] - cosine.max(axis=1)[text]) * 20)
        score = np.bincount(text, weight * self.labels[near], len(counts)) / np.bincount(text, weight, len(counts))
        bare = ~self.vectors.any(axis=1)
        score[~placed.any(axis=1)] = self.labels[bare].mean() if bare.any() else self.labels.mean()
        return score


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts of ``docs`` each term occurs, and the number of texts."""
    def count(batches):
        totals = np.zeros(N_TERMS + 1, dtype=np.int64)
        for batch in batches:
            for part in _slices(batch.column(0)):
                totals[:-1] += (_form_counts(part) > 0).sum(axis=0)
                totals[-1] += len(part)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["term", "n"])

    totals = np.zeros(N_TERMS + 1, dtype=np.int64)
    for row in (docs.select("text").mapInArrow(count, "term long, n long")
                .groupBy("term").agg(F.sum("n").alias("n")).collect()):
        totals[row["term"]] = row["n"]
    return totals[:-1], int(totals[-1])


def train_neighbours(docs: DataFrame, sample: DataFrame) -> NeighbourModel:
    """Term weights from all of ``docs``, vectors from a bounded ``sample(text, label)``."""
    frequency, n = document_frequencies(docs)
    weights = np.log((1 + n) / (1 + frequency)) + 0.2
    rows = sample.toArrow()
    model = NeighbourModel(weights, np.zeros((N_TERMS, 0)), np.zeros((0, 0)), np.zeros(0))
    if rows.num_rows:
        terms = np.concatenate([model.weigh(_form_counts(p)).astype(np.float32)
                                for p in _slices(rows["text"].combine_chunks())])
        values, vectors = np.linalg.eigh((terms.T @ terms).astype(np.float64))
        model.directions = vectors[:, np.argsort(-values)[:DIMENSIONS]]
        placed = terms @ model.directions
        model.vectors = placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-12)
        model.labels = rows["label"].to_numpy().astype(np.float64)
    return model


def quality_score(spark: SparkSession, model: NeighbourModel):
    """A function of a text column: from 0 to 1, how likely the text has label 1.

    Null and empty texts get the share of label 1 among labelled texts without terms, or among
    all labelled texts if there are none. Without any labelled text every score is 0.5.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        votes = [shared.value.vote(_form_counts(p)) for p in _slices(texts)]
        return pa.array(np.concatenate(votes) if votes else [], pa.float64())

    return score


def held_out() -> Column:
    """A fixed fifth of the documents, never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out())
    model = train_neighbours(docs, labelled_sample(docs, labels, "quality", SAMPLE_ROWS))
    return docs.select(
        "doc_id", held_out().alias("held_out"), quality_score(spark, model)("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
