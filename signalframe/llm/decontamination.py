"""Benchmark decontamination: which documents hold passages of benchmark items.

An item is compared in windows of thirteen consecutive words. The search is a set
join with a prefix filter. A window can only be contained in a document that holds all
its shingles (runs of three words), so it is enough to look up one of them, and the
rarest in the corpus gives the fewest candidates. So a first pass counts the benchmark's
shingles in all documents. A second pass finds each window's rarest shingle, drops
candidates that would not fit between the borders of the text, and compares the rest
word by word.

The benchmark is sent to the tasks in blocks of bounded size, one pass over the
documents per block. Documents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.words import gram_fits, gram_hashes, split_words, text_slices
from signalframe.session import checkpoint_dir
from signalframe.sources.tables import table_path

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# Text of benchmark items that one pass looks for; a task's copy takes about 30 times that.
BLOCK_BYTES = 4 << 20

FOUND = "n_words long, spans array<struct<first: long, end: long>>, items array<string>"

# Words in a document's spans; where spans overlap, their words count once.
_HIT_WORDS = """
    aggregate(array_sort(found.spans), named_struct('n', 0L, 'end', 0L),
              (so_far, s) -> named_struct(
                  'n', so_far.n + greatest(0L, s.end - greatest(s.first, so_far.end)),
                  'end', greatest(s.end, so_far.end)),
              so_far -> so_far.n)"""


@dataclass
class WindowIndex:
    """The distinct windows of a block of benchmark items."""

    items: list[str]                 # sorted, so that item numbers sort alike
    words: np.ndarray                # word hashes of all items
    start: np.ndarray                # window -> its first place in ``words``
    size: np.ndarray                 # window -> its number of words
    owners: np.ndarray               # item numbers, grouped by window
    owner_borders: np.ndarray
    prefixes: dict[int, tuple] = field(default_factory=dict)  # shingle size -> sorted lookup

    def shingles(self):
        """For each shingle size: hash, window and place of every shingle."""
        for size in np.unique(np.minimum(self.size, SHINGLE_WORDS)):
            own = np.flatnonzero(np.minimum(self.size, SHINGLE_WORDS) == size)
            grams = gram_hashes(self.words, int(size))
            places = self.size[own] - size + 1
            window = np.repeat(own, places)
            place = np.arange(len(window)) - np.repeat(np.cumsum(places) - places, places)
            yield int(size), grams[self.start[window] + place], window, place


def index_windows(items: list[tuple[str, str]]) -> WindowIndex:
    """Cut items (id, text) into windows; an item of fewer words is one window."""
    names = sorted({i for i, _ in items if i is not None}, key=lambda s: s.encode())
    number = {name: k for k, name in enumerate(names)} | {None: -1}
    words, starts, sizes, owners, done = [], [], [], [], 0
    for part in text_slices(pa.array([text for _, text in items], pa.string())):
        found = split_words(part)
        words.append(found.hashes())
        for i, n in enumerate(found.counts):
            if n:
                size = min(n, WINDOW_WORDS)
                first = done + found.borders[i] + np.arange(n - size + 1)
                starts.append(first)
                sizes.append(np.full(len(first), size))
                owners.append(np.full(len(first), number[items[part.first + i][0]]))
        done += len(found.start)
    join = lambda x, kind=np.int64: np.concatenate(x).astype(kind) if x else np.empty(0, kind)
    words, starts, sizes, owners = join(words, np.uint64), join(starts), join(sizes), join(owners)
    # Equal windows of several items are looked up once.
    content = np.empty(len(starts), dtype=np.uint64)
    for size in np.unique(sizes):
        content[sizes == size] = gram_hashes(words, int(size))[starts[sizes == size]]
    _, one, same = np.unique(content, return_index=True, return_inverse=True)
    order = np.argsort(same, kind="stable")
    borders = np.searchsorted(same[order], np.arange(len(one) + 1))
    return WindowIndex(names, words, starts[one], sizes[one], owners[order], borders)


def _matches(keys: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in ``grams``, position in the sorted ``keys``) of equal values."""
    low = np.searchsorted(keys, grams)
    hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == grams)
    low = low[hit]
    times = np.searchsorted(keys, grams[hit], "right") - low
    at = np.repeat(hit, times)
    return at, np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)


def choose_prefixes(docs: DataFrame, index: WindowIndex) -> None:
    """Give each window its rarest shingle, by the counts in all texts of ``docs``."""
    spark = docs.sparkSession
    keys = {size: np.unique(grams) for size, grams, _, _ in index.shingles()}
    shared = spark.sparkContext.broadcast(keys)

    def count(batches):
        totals = {size: np.zeros(len(k), dtype=np.int64) for size, k in shared.value.items()}
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words = split_words(part)
                hashes = words.hashes()
                for size, known in shared.value.items():
                    grams = gram_hashes(hashes, size)[gram_fits(words, size)]
                    _, k = _matches(known, grams)
                    totals[size] += np.bincount(k, minlength=len(known))
        for size, n in totals.items():
            k = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(k), size)), pa.array(k), pa.array(n[k])],
                names=["size", "shingle", "n"])

    counts = {size: np.zeros(len(k), dtype=np.int64) for size, k in keys.items()}
    totals = (docs.select("text").mapInArrow(count, "size long, shingle long, n long")
              .groupBy("size", "shingle").agg(F.sum("n").alias("n")))
    for row in totals.toLocalIterator():
        counts[row["size"]][row["shingle"]] = row["n"]
    for size, grams, window, place in index.shingles():
        rarity = counts[size][np.searchsorted(keys[size], grams)]
        order = np.lexsort((place, rarity, window))
        best = order[np.unique(window[order], return_index=True)[1]]
        best = best[np.argsort(grams[best], kind="stable")]
        index.prefixes[size] = grams[best], window[best], place[best]


def find_windows(index: WindowIndex, texts: pa.Array) -> pa.Array:
    """For each text: its word count, the runs of words in found windows, and the items."""
    n_words, spans, items = [], [], []
    for part in text_slices(texts):
        words = split_words(part)
        hashes = words.hashes()
        text = words.text_of_word()
        starts, windows = [], []
        for size, (keys, window, place) in index.prefixes.items():
            at, k = _matches(keys, gram_hashes(hashes, size))
            start, window = at - place[k], window[k]
            # The window must lie within the text that holds its first word.
            end = start + index.size[window]
            fits = (start >= 0) & (end <= len(hashes))
            fits[fits] = end[fits] <= words.borders[text[start[fits]] + 1]
            start, window = start[fits], window[fits]
            for j in range(WINDOW_WORDS):
                inside = j < index.size[window]
                same = ~inside
                same[inside] = (hashes[start[inside] + j]
                                == index.words[index.start[window[inside]] + j])
                start, window = start[same], window[same]
            starts.append(start)
            windows.append(window)
        start = np.concatenate(starts) if starts else np.empty(0, np.int64)
        window = np.concatenate(windows) if windows else np.empty(0, np.int64)

        # Overlapping windows form one run of words.
        order = np.argsort(start, kind="stable")
        first, end = start[order], np.maximum.accumulate((start + index.size[window])[order])
        new = np.ones(len(order), dtype=bool)
        new[1:] = first[1:] >= end[:-1]
        first, end = first[new], end[np.append(np.flatnonzero(new)[1:], len(order))[:new.sum()] - 1]

        owners = index.owner_borders[window + 1] - index.owner_borders[window]
        owner = index.owners[np.repeat(index.owner_borders[window], owners) + np.arange(owners.sum())
                             - np.repeat(np.cumsum(owners) - owners, owners)]
        pairs = np.stack([np.repeat(text[start], owners), owner])
        pairs = np.unique(pairs[:, owner >= 0], axis=1)
        n_words.extend(words.counts)
        run_text = text[first]
        for i in range(len(part)):
            low = words.borders[i]
            a, b = np.searchsorted(run_text, (i, i + 1))
            spans.append([(int(x - low), int(y - low)) for x, y in zip(first[a:b], end[a:b])])
            a, b = np.searchsorted(pairs[0], (i, i + 1))
            items.append([index.items[k] for k in pairs[1, a:b]])
    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()),
         pa.array([[{"first": x, "end": y} for x, y in s] for s in spans], pa.list_(span)),
         pa.array(items, pa.list_(pa.string()))], names=["n_words", "spans", "items"])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with a struct ``found``: what each text shares with ``benchmark(item_id, text)``.

    Its fields are n_words; spans, the runs of words (first, end) that lie in a window of
    an item; and items, the sorted distinct item_ids of those windows, as strings.

    A null or empty text has no words and shares nothing, in documents as in the
    benchmark. A null item_id marks words but is never listed. Every input row stays,
    with all its columns; a column named ``found`` is replaced.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    empty = F.struct(F.lit(0).cast("long").alias("n_words"),
                     F.expr("cast(array() as array<struct<first: long, end: long>>)").alias("spans"),
                     F.expr("cast(array() as array<string>)").alias("items"))
    docs = docs.withColumn("found", empty)
    for b in range(blocks):
        if b:  # one block at a time in a task's memory
            checkpoint_dir(spark)
            docs = docs.checkpoint()
        index = index_windows([tuple(r) for r in benchmark.where(block == b).collect()])
        choose_prefixes(docs, index)
        shared = spark.sparkContext.broadcast(index)

        @F.arrow_udf(FOUND)
        def look_up(texts: pa.Array) -> pa.Array:
            return find_windows(shared.value, texts)

        docs = docs.withColumn("found", F.struct("found", look_up("text").alias("new"))).withColumn(
            "found", F.struct(
                F.col("found.new.n_words").alias("n_words"),
                F.concat("found.found.spans", "found.new.spans").alias("spans"),
                F.array_sort(F.array_union("found.found.items", "found.new.items")).alias("items")))
    return docs


def n_hit() -> Column:
    """Words of a document that lie in a benchmark window."""
    return F.expr(_HIT_WORDS)


def is_contaminated() -> Column:
    """At least a twentieth of the document's words lie in benchmark windows."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("found.n_words"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_passages(docs, benchmark).select(
        "doc_id", "found.n_words", n_hit().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
