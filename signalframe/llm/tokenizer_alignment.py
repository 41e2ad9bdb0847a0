"""Which tokens of two tokenizers cover the same text, counted over a corpus.

Both tokenizers cut the same bytes. Where both cut at the same place, a group of aligned tokens
ends; an A token and a B token are linked where their bytes overlap. For an id pair, the job
counts the documents that hold it linked, and for each A id it finds the highest such count.

A record of every pair in every document would need several times the corpus as shuffled rows.
So tasks pack their records into runs: deals them to ``BUCKETS`` by the lowest bits of the A id,
sorts each bucket by A id, B id and document, and compresses its columns. Then

1. each task merges the pair columns of its runs, smallest runs first from a heap, and Spark adds
   up the counts of all tasks;
2. the counts of a bucket meet its runs again. In the order of A ids, the highest count of each
   is known after one pass, and the runs stream past it, one at a time, giving every document
   what its links add. Several tasks share the runs of a bucket.

The counts of a bucket are bounded by the two vocabularies, not by the corpus.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.token_counts import PIECE, _byte_letters
from signalframe.session import checkpoint_dir
from signalframe.sources.tables import table_path

BUCKETS = 64
# Records in memory before they are written as runs, and characters tokenized at a time.
RUN_RECORDS = 1 << 20
SLICE_CHARS = 1 << 20
# Runs held before the smallest are merged.
FAN_IN = 32
_B_BITS = 32

Encode = Callable[[list[str]], list[list[int]]]


def byte_level_tokenizer(path: str) -> tuple[Encode, list[bytes]]:
    """A byte-level .json tokenizer: its encoder of space + text, and the bytes of each token.

    The vocabulary runs in the tiktoken library, which gives the same tokens in a quarter of the
    time. Special tokens have no rank there, so their strings in a text are plain text.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters = _byte_letters()
    pieces = [b""] * (max(model["vocab"].values()) + 1)
    for token, number in model["vocab"].items():
        pieces[number] = bytes(letters[c] for c in token)
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    # Single bytes come first, then merged tokens in the order in which merges apply.
    ids = [model["vocab"][t] for t in (*(t for t in model["vocab"] if len(t) == 1), *merged)]
    ranks = {pieces[number]: rank for rank, number in enumerate(ids)}
    encoding = tiktoken.Encoding(path, pat_str=PIECE.pattern, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [list(map(ids.__getitem__, encoding.encode_ordinary(" " + t))) for t in texts], pieces


def piece_tokenizer(path: str) -> tuple[Encode, list[bytes]]:
    """A .model tokenizer, which puts a space before each text, and the bytes of each token."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i in range(model.get_piece_size()) for p in [model.id_to_piece(i)]]
    return lambda texts: model.encode(texts, num_threads=1), pieces


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 3)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=kind)


class Aligner:
    """Aligns the tokens of texts, many texts at a time."""

    def __init__(self, a_file: str, b_file: str):
        self.encode_a, self.a = byte_level_tokenizer(a_file)
        self.encode_b, self.b = piece_tokenizer(b_file)
        self.a_size, self.b_size = (np.array([len(x) for x in side]) for side in (self.a, self.b))
        # Each token number with the mark that follows it: within its side, or at the side's end.
        self.marked = [b"%d%c" % (i, mark) for side, marks in ((self.a, b",|"), (self.b, b",;"))
                       for mark in marks for i in range(len(side))]

    def _tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of both sides, none where a side does not give back the text."""
        both = self.encode_a(texts), self.encode_b(texts)
        for i, text in enumerate(texts):
            raw = (" " + text).encode()
            if not text or any(b"".join(map(side.__getitem__, ids[i])) != raw
                               for side, ids in zip((self.a, self.b), both)):
                both[0][i], both[1][i] = [], []
        return both

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray, np.ndarray]:
        """Figures of each text; then the text number and the id pair of each link."""
        ids_a, ids_b = self._tokens(texts)
        n_a, n_b = (np.array([len(x) for x in ids]) for ids in (ids_a, ids_b))
        a, b = (np.array([i for x in ids for i in x], dtype=np.int64) for ids in (ids_a, ids_b))
        own = np.repeat(np.arange(len(texts)), n_a)
        end_a, end_b = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        # For each place between two bytes: whether a token ends there, and how many ended before.
        cut_a, cut_b = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), dtype=bool)
        cut_a[end_a], cut_b[end_b] = True, True
        both = cut_a & cut_b
        before_a, before_b, before = (np.cumsum(cut) - cut for cut in (cut_a, cut_b, both))
        # Between two neighbouring ends of either side lies exactly one overlapping pair.
        ends = np.flatnonzero(cut_a | cut_b)
        link_a, link_b = before_a[ends], before_b[ends]
        # Tokens of each side up to the end of each group.
        shared = np.flatnonzero(both)
        upto_a, upto_b = (np.concatenate([[0], x[shared] + 1]) for x in (before_a, before_b))
        last_a, last_b = both[end_a], both[end_b]
        marked = np.empty(len(a) + len(b), dtype=np.int64)
        marked[np.arange(len(a)) + upto_b[before[end_a]]] = a + last_a * len(self.a)
        marked[np.arange(len(b)) + upto_a[before[end_b] + 1]] = (
            b + (2 * len(self.a) + last_b * len(self.b)))
        written = list(map(self.marked.__getitem__, marked.tolist()))
        borders = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        digests = [hashlib.sha256(b"".join(written[i:j])[:-1]).hexdigest() if j > i else ""
                   for i, j in zip(borders, borders[1:])]
        figures = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(own[last_a], minlength=len(texts)),
                   "n_links": np.bincount(own[link_a], minlength=len(texts)), "groups_sha256": digests}
        return figures, own[link_a], a[link_a] << _B_BITS | b[link_b]


_FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
_RUN = ["pairs", "holders", "docs", "times"]


def _runs(docs: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Records as one compressed run for each bucket, sorted by pair and document."""
    bucket = pairs >> _B_BITS & BUCKETS - 1
    order = np.lexsort((docs, pairs, bucket))
    docs, pairs, times, bucket = docs[order], pairs[order], times[order], bucket[order]
    for low, high in zip(*(np.searchsorted(bucket, np.unique(bucket), side) for side in ("left", "right"))):
        distinct, holders = np.unique(pairs[low:high], return_counts=True)
        columns = (np.diff(distinct, prepend=0), holders.astype(np.int32),
                   docs[low:high].astype(np.int32), times[low:high].astype(np.int32))
        yield int(bucket[low]), [_pack(x) for x in columns]


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Whole texts of about ``SLICE_CHARS`` together, with the place of the first."""
    part, first, size = [], 0, 0
    for i, text in enumerate(texts):
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield first, part
            part, first, size = [], i + 1, 0
    if part:
        yield first, part


def _encoder(a_file: str, b_file: str, schema: pa.Schema):
    """The task that turns (row, doc_id, text) into figures of documents and runs of records."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held, size, first = Aligner(a_file, b_file), [], 0, 0

        def rows(n: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                 for f in schema], schema=schema)

        def written() -> Iterator[pa.RecordBatch]:
            for bucket, columns in _runs(*(np.concatenate(x) for x in zip(*held))):
                yield rows(1, row=[first], bucket=[bucket], **{k: [x] for k, x in zip(_RUN, columns)})

        for batch in batches:
            for at, texts in _slices(batch.column("text")):
                figures, docs, pairs = aligner.align(texts)
                row = batch.column("row").slice(at, len(texts))
                yield rows(len(texts), row=row.to_pylist(), **figures,
                           doc_id=batch.column("doc_id").slice(at, len(texts)).to_pylist())
                order = np.lexsort((pairs, docs))
                docs, pairs = docs[order], pairs[order]
                new = np.flatnonzero(np.diff(docs, prepend=-1) | np.diff(pairs, prepend=-1))
                if not held:
                    first = row[0].as_py()
                held.append((docs[new] + (row[0].as_py() - first), pairs[new],
                             np.diff(new, append=len(docs))))
                size += len(new)
                if size >= RUN_RECORDS:
                    yield from written()
                    held, size = [], 0
        if held:
            yield from written()

    return encode


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of all runs of a task with the number of documents that hold them."""
    heap, number = [], count()

    def merge_smallest() -> None:
        (_, _, a, m), (_, _, b, n) = heapq.heappop(heap), heapq.heappop(heap)
        pairs, times = np.concatenate([a, b]), np.concatenate([m, n])
        order = np.argsort(pairs, kind="stable")  # merges sorted parts
        pairs, times = pairs[order], times[order]
        new = np.flatnonzero(np.diff(pairs, prepend=-1))
        heapq.heappush(heap, (len(new), next(number), pairs[new], np.add.reduceat(times, new)))

    for batch in batches:
        for pairs, holders in zip(batch.column("pairs"), batch.column("holders")):
            pairs = np.cumsum(_unpack(pairs.as_py(), np.int64))
            heapq.heappush(heap, (len(pairs), next(number), pairs,
                                  _unpack(holders.as_py(), np.int32).astype(np.int64)))
            if len(heap) > FAN_IN:
                merge_smallest()
    while len(heap) > 1:
        merge_smallest()
    for _, _, pairs, holders in heap:
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(holders)], names=["pair", "n_docs"])


def _stream_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each run adds to its documents. The counts of a bucket come before its runs."""
    for batch in batches:
        for i in range(len(batch)):
            known = batch.column("known")[i]
            if known.is_valid:
                pairs, n_docs = (known.values.field(k).to_numpy() for k in ("pair", "n_docs"))
                side = pairs >> _B_BITS
                new = np.flatnonzero(np.diff(side, prepend=-1))
                highest = np.repeat(np.maximum.reduceat(n_docs, new), np.diff(new, append=len(side)))
                continue
            own, holders, docs, times = (
                _unpack(batch.column(name)[i].as_py(), kind)
                for name, kind in zip(_RUN, (np.int64, np.int32, np.int32, np.int32)))
            at = np.repeat(np.searchsorted(pairs, np.cumsum(own)), holders)
            low = int(docs.min())
            best, total = np.zeros((2, int(docs.max()) - low + 1), dtype=np.int64)
            np.add.at(best, docs - low, times * (n_docs[at] == highest[at]))
            np.add.at(total, docs - low, times * n_docs[at])
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(held + (low + batch.column("row")[i].as_py())), pa.array(best[held]),
                 pa.array(total[held])], names=["row", "n_best", "count_sum"])


def encode_documents(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` once: a row for each document, and packed runs of links."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"row long, doc_id {id_type}, " + ", ".join(f"{x} long" for x in _FIGURES)
              + ", groups_sha256 string, bucket long, " + ", ".join(f"{x} binary" for x in _RUN))
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(_encoder(a_file, b_file, arrow), schema).checkpoint()


def linked_pairs(encoded: DataFrame) -> DataFrame:
    """(pair, n_docs): linked ids as A id * 2^32 + B id, and how many documents hold the pair."""
    return (encoded.where("bucket IS NOT NULL").select("pairs", "holders")
            .mapInArrow(_merge_counts, "pair long, n_docs long")
            .groupBy("pair").agg(F.sum("n_docs").alias("n_docs")))


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How two tokenizers' tokens of each text of ``docs(doc_id, text)`` match.

    ``a_file`` is a byte-level .json tokenizer, ``b_file`` a .model one. Returns doc_id, n_a and
    n_b (tokens), n_groups, n_links, n_best (links that are the most common for their A id),
    count_sum (documents holding the pair, over all links) and groups_sha256 (of the groups
    written as a1,a2|b1;a3|b2,b3).

    Null and empty texts, and those that a tokenizer does not give back byte for byte, have no
    tokens: their figures are 0 and the digest is empty. Null and repeated doc_ids keep their
    rows, and each row counts as a document. Other columns are not used.
    """
    encoded = encode_documents(docs, a_file, b_file)
    runs = encoded.where("bucket IS NOT NULL")
    # Tasks among which the runs of a bucket are dealt.
    spread = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // BUCKETS)
    known = (
        linked_pairs(encoded)
        .groupBy(F.shiftright("pair", _B_BITS).bitwiseAND(F.lit(BUCKETS - 1).cast("long")).alias("bucket"))
        .agg(F.sort_array(F.collect_list(F.struct("pair", "n_docs"))).alias("known"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    )
    added = (
        runs.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(spread)).cast("int"))
        .select("bucket", "part", "row", *_RUN)
        .unionByName(known, allowMissingColumns=True)
        .repartition("bucket", "part")
        .sortWithinPartitions("bucket", "part", F.isnull("known"))
        .select("row", "known", *_RUN)
        .mapInArrow(_stream_back, "row long, n_best long, count_sum long")
        .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    return encoded.where("bucket IS NULL").join(added, "row", "left").select(
        "doc_id", *_FIGURES, F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def document_token_alignment(spark: SparkSession, tables_dir: str,
                             tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer over all documents.

    Both files lie in ``tokenizer_dir``, by default the folder that the environment variable
    TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
