"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of ``window`` bytes that also starts anywhere else. Comparing
all windows would shuffle a row for every byte. Instead:

1. Each window picks an anchor, the string of ``anchor`` bytes in it with the smallest hash. Equal windows
   pick equal anchors. Neighbouring windows mostly share theirs, so a text falls into
   runs of windows with a common anchor, one for about half as many bytes as a window is longer
   than its anchor.
2. A run whose anchor occurs once in the corpus has no repeated window. A run that occurs
   elsewhere as a whole has only repeated ones. That settles nearly all runs.
3. What is left lies at the ends of repeated passages. Only for these anchors are single windows
   compared, with one copy of each different run.

Every decision rests on equality of 64-bit hashes of the strings in question. Spark's shuffle
does the sorting, on disk where memory does not suffice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalframe.llm.words import Powers, mix, text_slices
from signalframe.sources.tables import table_path

# Windows looked at together; positions must fit the low bits that ``_runs`` packs them in.
PIECE = 1 << 19
_PLACE = np.uint64((1 << 24) - 1)
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


class Substrings:
    """Hashes of any substrings of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.base, self.inverse = Powers.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data] * self.base[:len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _anchors(strings: Substrings, n_windows: int, size: int, anchor: int) -> np.ndarray:
    """Where the anchor of each window starts; the first one if several are equal."""
    start = np.arange(n_windows + size - anchor)
    keys = strings.hash(start, start + anchor) & ~_PLACE | start.astype(np.uint64)
    # Minima of all ranges of ``width`` keys, from minima within blocks of that width.
    width = size - anchor + 1
    blocks = np.full(-(-len(keys) // width) * width, ~np.uint64(0))
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n_windows], ahead[width - 1:width - 1 + n_windows])
    return (least & _PLACE).astype(np.int64)


def _runs(size: int, anchor_size: int):
    """Runs of windows with a common anchor: first and last window, hashes of anchor and run."""
    def runs(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                text = np.repeat(np.arange(len(part)), np.diff(part.offsets))
                for at in range(0, len(part.data) - size + 1, PIECE):
                    data = part.data[at:at + PIECE + size - 1]
                    n_windows = len(data) - size + 1
                    own = text[at:at + len(data)]
                    window = np.flatnonzero(own[:n_windows] == own[size - 1:])
                    if not len(window):
                        continue
                    strings = Substrings(data)
                    anchor = _anchors(strings, n_windows, size, anchor_size)[window]
                    new = np.ones(len(window), dtype=bool)
                    new[1:] = (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)
                    new = np.flatnonzero(new)
                    first, last = window[new], window[np.append(new[1:], len(window)) - 1]
                    anchor, own = anchor[new], own[first]
                    shift = at - part.offsets[own]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(own + part.first)),
                         pa.array(first + shift), pa.array(last + shift),
                         pa.array(strings.hash(anchor, anchor + anchor_size).view(np.int64)),
                         pa.array(strings.hash(first, last + size).view(np.int64))],
                        names=["row", "first", "last", "anchor", "whole"])

    return runs


def _open_windows(size: int):
    """The single windows of the runs to compare."""
    def windows(batches):
        for batch in batches:
            rows, texts, runs = (batch.column(name) for name in ("row", "text", "runs"))
            for i in range(len(batch)):
                left = [r for r in runs[i].as_py() or () if r["compare"]]
                if not left:
                    continue
                data = np.frombuffer(texts[i].as_py().encode(), dtype=np.uint8)
                for run in left:
                    low, n = run["first"], run["last"] - run["first"] + 1
                    start = np.arange(n)
                    hashes = Substrings(data[low:low + n + size - 1]).hash(start, start + size)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(rows[i], n), pa.array(start + low), pa.array(hashes.view(np.int64))],
                        names=["row", "at", "window"])

    return windows


def _cut(size: int):
    """Each text without the bytes of its repeated windows."""
    def cut(texts: pa.Array, runs: pa.Array, windows: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, own, single in zip(texts, runs, windows):
            raw = (text.as_py() or "").encode()
            found = [(r["first"], r["last"] + size) for r in own.as_py() or () if r["settled"]]
            found += [(at, at + size) for at in single.as_py() or ()]
            merged: list[list[int]] = []
            for low, high in sorted(found):
                if merged and low <= merged[-1][1]:
                    merged[-1][1] = max(high, merged[-1][1])
                else:
                    merged.append([low, high])
            borders = [0, *(x for span in merged for x in span), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(borders[::2], borders[1::2])))
            removed.append(len(raw) - len(kept[-1]))
            spans.append(len(merged))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            names=["kept", "n_removed", "n_spans"])

    return cut


def whole_characters(column: str) -> Column:
    """UTF-8 bytes as text, without the rest of any character that was cut through."""
    @F.arrow_udf("string")
    def decode(data: pa.Array) -> pa.Array:
        return pa.array([x.as_py().decode("utf-8", "ignore") for x in data], pa.string())

    return decode(column)


def remove_repeated_text(docs: DataFrame, window: int = 400, anchor: int = 272) -> DataFrame:
    """``docs`` with a struct ``repeats``: kept (bytes), n_removed and n_spans of each text.

    Removed are strings of ``window`` bytes or more that occur again. ``anchor`` changes only the
    cost: a longer one is repeated less often, a shorter one makes fewer runs.

    All occurrences of a repeated string go, within one text as across texts, and strings are
    judged on the input. n_spans counts the maximal runs of removed bytes.

    Null, empty and short texts lose nothing; null counts as empty. Every row stays, with
    all its columns; a column named ``repeats`` is replaced. The texts are read twice, so
    ``docs`` must give the same rows in the same order each time, as a stored table does.
    """
    columns = [c for c in docs.columns if c != "repeats"]
    others = F.struct(F.lit(0), *(c for c in columns if c != "text"))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "text", others.alias("input"))
    occurrences = lambda *key: F.count("*").over(Window.partitionBy(*key))
    copy = F.row_number().over(Window.partitionBy("anchor", "whole").orderBy("row", "first"))
    runs = (
        texts.select("row", "text")
        .mapInArrow(_runs(window, anchor), "row long, first long, last long, anchor long, whole long")
        .withColumn("n", occurrences("anchor")).where("n > 1")
        .withColumn("same", occurrences("anchor", "whole"))
        .withColumn("settled", F.col("same") > 1)
        .withColumn("compare", (F.col("same") < F.col("n")) & (copy == 1))
        .groupBy("row")
        .agg(F.collect_list(F.struct("first", "last", "settled", "compare")).alias("runs"))
    )
    texts = texts.join(runs, "row", "left")
    windows = (
        texts.mapInArrow(_open_windows(window), "row long, at long, window long")
        .withColumn("n", occurrences("window")).where("n > 1")
        .groupBy("row").agg(F.collect_list("at").alias("windows"))
    )
    cut = F.arrow_udf(_cut(window), "kept binary, n_removed long, n_spans long")
    return (texts.join(windows, "row", "left")
            .select(*(F.col("text") if c == "text" else F.col("input")[c].alias(c) for c in columns),
                    cut("text", "runs", "windows").alias("repeats")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings that the corpus repeats."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeated_text(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
