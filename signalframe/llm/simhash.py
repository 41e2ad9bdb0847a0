"""Near-duplicate documents by SimHash with bit-sliced comparison.

A text's fingerprint has 64 bits, each the majority vote of that bit over the hashes of
all word shingles. Texts whose fingerprints differ in few bits are near-duplicates.

Finding all such pairs: cut the fingerprint into six parts. If at most three bits
differ, at least three parts are equal, so fingerprints are compared only where some
choice of three parts agrees. The comparison is bit-sliced. Bit planes are stored
vertically, 64 fingerprints to a machine word, and each plane updates the distances of
64 pairs at once in carry-save counters. Rows of pairs are abandoned as soon as all of
them exceed the allowed distance.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.components import connected_components
from signalframe.llm.words import text_slices
from signalframe.session import checkpoint_dir
from signalframe.sources.tables import table_path

HASH_SEED = 42
# Fingerprints that agree on one choice of parts are compared in blocks of about this many.
BLOCK_ROWS = 8192
QUERY_ROWS = 256

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text; 0 if it has no word."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    shingles = zip([0, *ends], ends[shingle_words - 1:] or ends[-1:])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in shingles],
                      dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 4096):
        votes += _bits(hashes[i:i + 4096]).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits per value, lowest first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def near_pairs(queries: np.ndarray, others: np.ndarray, max_distance: int) -> np.ndarray:
    """Index pairs (query, other) whose values differ in at most ``max_distance`` bits."""
    words = -(-len(others) // 64)
    padded = np.zeros(words * 64, dtype=np.uint64)
    padded[:len(others)] = others
    planes = np.packbits(np.ascontiguousarray(_bits(padded).T), axis=1, bitorder="little").view("<u8")
    asked = (_bits(queries).T.astype(np.uint64) * _ALL)[:, :, None]
    rows = np.arange(len(queries))
    # counters[k] holds bit k of 64 distances a word; ``over`` marks those past all bits.
    counters = np.zeros((max(1, max_distance.bit_length()), len(rows), words), dtype=np.uint64)
    over = np.zeros((len(rows), words), dtype=np.uint64)
    for plane in range(64):
        carry = planes[plane] ^ asked[plane, rows]
        for counter in counters:
            new = counter & carry
            counter ^= carry
            carry = new
        over |= carry
        if plane % 8 == 7:
            alive = (over != _ALL).any(axis=1)
            if not alive.all():
                rows, over, counters = rows[alive], over[alive], counters[:, alive]
            if not len(rows):
                break
    row, word = np.nonzero(over != _ALL)
    at, lane = np.nonzero(_bits(~over[row, word]))
    query, other = rows[row[at]], word[at] * 64 + lane
    real = other < len(others)
    query, other = query[real], other[real]
    close = np.bitwise_count(queries[query] ^ others[other]) <= max_distance
    return np.stack([query[close], other[close]])


def _spanning_links(values: np.ndarray, groups: np.ndarray, max_distance: int):
    """Links that connect all near values of each group; ``groups`` is sorted."""
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = []
    for low in range(0, len(values), QUERY_ROWS):
        high = min(low + QUERY_ROWS, len(values))
        end = int(np.searchsorted(groups, groups[high - 1], "right"))
        query, other = near_pairs(values[low:high], values[low:end], max_distance)
        later = other > query
        for i, j in zip((query[later] + low).tolist(), (other[later] + low).tolist()):
            a, b = root(i), root(j)
            if a != b:
                parent[b] = a
                links.append((i, j))
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return values[pairs[:, 0]], values[pairs[:, 1]]


def fingerprint_links(prints: DataFrame, max_distance: int, parts: int = 6) -> DataFrame:
    """Links (a, b) between the distinct ``fingerprint`` values that are near each other.

    Not all near pairs are returned, but enough of them to connect the same values.
    """
    if not 0 <= max_distance < parts:
        raise ValueError(f"max_distance must be from 0 to {parts - 1}")
    borders = [64 * i // parts for i in range(parts + 1)]
    masks = [sum((1 << borders[i + 1]) - (1 << borders[i]) for i in chosen)
             for chosen in combinations(range(parts), parts - max_distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*(
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
        for k, m in enumerate(signed))))
    keyed = prints.select("fingerprint", keys.alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    # A key with many fingerprints is cut into blocks, and each pair of blocks is compared.
    blocks = F.ceil(F.col("count") / BLOCK_ROWS)
    dealt = (
        keyed.join(shared, "key")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("fingerprint", F.xxhash64(
            "key", F.least("own", "with"), F.greatest("own", "with")).alias("block"))
    )

    def compare(batches):
        held = []
        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            blocks = held[-1][1]
            if not len(blocks) or blocks[0] == blocks[-1]:
                continue
            values, groups = (np.concatenate(x) for x in zip(*held))
            cut = int(np.searchsorted(groups, groups[-1]))
            held = [(values[cut:], groups[cut:])]
            yield links(values[:cut], groups[:cut])
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    def links(values, groups):
        a, b = _spanning_links(values.view(np.uint64), groups, max_distance)
        return pa.RecordBatch.from_arrays(
            [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return (dealt.repartition("block").sortWithinPartitions("block")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group the texts of ``docs(doc_id, text)`` whose fingerprints are linked.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    that can be reached over links of at most ``max_distance`` bits, itself included.

    Texts of fewer than ``shingle_words`` words are hashed whole. Null, empty and blank
    texts have fingerprint 0 and are linked like any other. Null and repeated doc_ids
    keep their rows; a component without any doc_id has a null component_id.
    """
    @F.arrow_udf("long")
    def sketch(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            raw, at = part.data.tobytes(), part.offsets.tolist()
            out += [fingerprint(raw[a:b], shingle_words) for a, b in zip(at, at[1:])]
        return pa.array(np.array(out, dtype=np.uint64).view(np.int64))

    checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", sketch("text").alias("fingerprint")).checkpoint()
    # Copies collapse here: everything up to the last join works on distinct fingerprints.
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, max_distance))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
