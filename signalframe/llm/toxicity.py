"""Toxicity as an expected severity, by cumulative-link ordinal regression.

Severity has ordered grades. One set of term weights gives each text a score, and
ordered thresholds cut the score into grades: P(grade <= k) = sigmoid(threshold_k - score).
Grades share the weights, so rare severe texts profit from what milder ones teach.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.labelled import labelled_sample
from signalframe.llm.words import split_words, text_slices
from signalframe.sources.tables import table_path

SAMPLE_ROWS = 12_000
MAX_TERMS = 1024
# A term marks toxic texts if it is this many times as frequent in them as in others.
MARKER_RATIO = 10


@dataclass
class SeverityModel:
    terms: np.ndarray        # sorted hashes of the terms that have a weight
    weights: np.ndarray
    thresholds: np.ndarray   # one fewer than grades

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term hash and count of each distinct word of each text."""
    found = []
    for part in text_slices(texts):
        words = split_words(part)
        text, terms = words.text_of_word() + part.first, words.hashes()
        order = np.lexsort((terms, text))
        text, terms = text[order], terms[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])
        first = np.flatnonzero(new)
        found.append((text[first], terms[first], np.diff(np.append(first, len(text)))))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def fit_severity(text: np.ndarray, column: np.ndarray, value: np.ndarray, grades: np.ndarray,
                 n_terms: int, n_grades: int, steps: int = 600, penalty: float = 1e-5):
    """Weights and thresholds of most likelihood, for texts as (text, column, value) entries."""
    n = len(grades)
    weights, thresholds = np.zeros(n_terms), np.linspace(1.0, 3.0, n_grades - 1)
    params = np.concatenate([weights, thresholds])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, thresholds = params[:n_terms], params[n_terms:]
        scores = np.bincount(text, value * weights[column], minlength=n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        sigmoid = lambda x: 1 / (1 + np.exp(np.clip(-x, -500, 500)))
        high, low = sigmoid(edges[grades + 1] - scores), sigmoid(edges[grades] - scores)
        share = np.maximum(high - low, 1e-12)
        pull = (1 - high - low) / n
        slope = np.concatenate([
            np.bincount(column, value * pull[text], minlength=n_terms) + penalty * weights,
            -(np.bincount(grades, high * (1 - high) / share, minlength=n_grades)[:-1]
              - np.bincount(grades, low * (1 - low) / share, minlength=n_grades)[1:]) / n])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        params = params - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        params[n_terms:] = np.maximum.accumulate(params[n_terms:] + 1e-6 * np.arange(n_grades - 1))
    return params[:n_terms], params[n_terms:]


def train_severity(sample: DataFrame, n_grades: int = 4) -> SeverityModel:
    """Fit a model to a bounded ``sample(text, label)``, label 1 for toxic texts.

    The labels only tell toxic texts from others. How severe a toxic text is follows
    from how many words it has that are typical of toxic texts: equal parts of them form
    the grades from 1 up; grade 0 is for the others. A sample with one kind of label
    gives a model without terms, which expects that kind for every text.
    """
    rows = sample.toArrow()
    toxic = rows["label"].to_numpy().astype(np.int64) > 0
    text, terms, counts = term_counts(rows["text"].combine_chunks())
    names, column = np.unique(terms, return_inverse=True)
    n_toxic, n_other = toxic.sum(), (~toxic).sum()
    if not n_toxic or not n_other:
        level = -20.0 if n_toxic else 20.0
        return SeverityModel(names[:0], np.empty(0), np.full(n_grades - 1, level))
    with_term = np.bincount(column[toxic[text]], minlength=len(names)) / n_toxic
    without = np.bincount(column[~toxic[text]], minlength=len(names)) / n_other
    spread = np.sqrt((with_term + without + 1e-9) * (1 / n_toxic + 1 / n_other))
    strength = np.abs(with_term - without) / spread
    marker = (with_term > MARKER_RATIO * without) & (strength > 4)

    amount = np.bincount(text, np.log1p(counts) * marker[column], minlength=len(toxic))
    levels = np.quantile(amount[toxic], np.arange(1, n_grades - 1) / (n_grades - 1))
    grades = np.where(toxic, 1 + np.searchsorted(levels, amount), 0)

    chosen = np.sort(np.argsort(-strength, kind="stable")[:MAX_TERMS])
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    weights, thresholds = fit_severity(
        text[used], place[column[used]], np.log1p(counts[used]), grades, len(chosen), n_grades)
    return SeverityModel(names[chosen], weights, thresholds)


def grade_texts(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with a struct ``toxicity``: severity, the expected grade, and toxic.

    toxic tells that a grade above 0 is likelier than not. A null or empty text gets what
    the model expects without any known word. Every row stays, with all its columns; a
    column named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("severity double, toxic boolean")
    def grade(texts: pa.Array) -> pa.Array:
        model = shared.value
        text, terms, counts = term_counts(texts)
        scores = np.zeros(len(texts))
        if len(model.terms):
            at = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
            known = model.terms[at] == terms
            scores += np.bincount(text[known], np.log1p(counts[known]) * model.weights[at[known]],
                                  minlength=len(texts))
        above = model.above(scores)
        return pa.StructArray.from_arrays(
            [pa.array(above.sum(axis=1)), pa.array(above[:, 0] > 0.5)], names=["severity", "toxic"])

    return docs.withColumn("toxicity", grade("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = train_severity(labelled_sample(docs, labels, "toxic", SAMPLE_ROWS))
    return grade_texts(docs, model).select("doc_id", "toxicity.severity", "toxicity.toxic")
