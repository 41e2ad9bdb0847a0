"""Cross-entropy difference: is a text more like a target than like the corpus at large?

Two word n-gram models are compared, one of target texts and one of all texts. They are
matched: both use the same vocabulary and order, and the background counts are scaled to
the target's size, so that smoothing acts alike. A text's score is the mean over its
tokens of the target model's loss minus the background model's. The lower it is, the
more the text resembles the target.

The vocabulary is every token of every text, so the models grow with the corpus. A row for
every run of every text would need several times the corpus as shuffled data. So texts are
tokenized once, into compressed blocks. Each block sends its different runs to the tasks that
add them up over all blocks, and gets their counts back; counting and scoring share this
exchange.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from signalframe.llm.words import ALPHANUMERIC, NOT_SPACE, TextSlice, Words, mix, text_slices
from signalframe.session import checkpoint_dir
from signalframe.sources.tables import table_path

ORDER = 3
MODELS = ["target", "background"]
LM = ["n_tokens", "target_loss", "background_loss", "difference"]
# Observations that a lower order, and each token of the vocabulary, count for.
PRIOR, SHARE = 5.0, 0.1
# Tokens of a block, and tokens of the corpus for each task that adds up runs.
BLOCK_TOKENS = 1 << 21
BUCKET_TOKENS = 1 << 20
# Ids of target documents that may be sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
# Stand before the first and after the last word of a text.
_START, _END = np.uint64(0), np.uint64(1)
_FACTOR = 0xD6E8FEB86659FD93

_SPACE, _WORD, _SYMBOL, _SINGLE = range(4)
_KIND = np.where(ALPHANUMERIC, _WORD, np.where(NOT_SPACE, _SYMBOL, _SPACE)).astype(np.uint8)
_KIND[:0x20] = _KIND[0x7F] = _SPACE


def split_tokens(part: TextSlice) -> Words:
    """Words, runs of ASCII symbols, and single characters of scripts written without spaces."""
    data = part.data
    kind = _KIND[data]
    if len(data) and data.max() >= 0xE0:
        after = np.append(data[1:], 0)
        # General punctuation to Han characters, and all characters of four bytes.
        alone = ((data >= 0xE2) & (data <= 0xE9)) | (data >= 0xF0)
        # Thai and Lao, Burmese, Khmer.
        alone |= (data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)
        alone |= (data == 0xE1) & (((after >= 0x80) & (after <= 0x82)) | (after == 0x9E) | (after == 0x9F))
        lead = np.flatnonzero(alone)
        for k in range(4):
            own = lead if k < 3 else lead[data[lead] >= 0xF0]
            kind[own + k] = _SINGLE
    else:
        lead = np.empty(0, dtype=np.int64)
    new = np.ones(len(data) + 1, dtype=bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[part.offsets] = True
    new[lead] = True
    borders = np.flatnonzero(new)
    start, end = borders[:-1], borders[1:]
    used = kind[start] != _SPACE
    start, end = start[used], end[used]
    return Words(start, end, np.searchsorted(start, part.offsets), data)


def _pack(values: np.ndarray, level: int = 1) -> bytes:
    """Compressed values; bytes of equal weight stand together, as the high ones are mostly 0."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), level)


def _unpack(data: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data.as_py()), dtype=np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _encode_block(words: np.ndarray, sizes: np.ndarray) -> dict[str, bytes]:
    """Token hashes of whole texts as a sorted vocabulary and places in it, frequent tokens first."""
    vocabulary, place, times = np.unique(words, return_inverse=True, return_counts=True)
    common = np.argsort(-times, kind="stable")
    rank = np.empty(len(common), dtype=np.uint32)
    rank[common] = np.arange(len(common))
    return {"vocabulary": _pack_sorted(vocabulary), "ranks": _pack(rank, 3), "tokens": _pack(rank[place], 9),
            "sizes": _pack(sizes)}


def _block_runs(block: dict[str, pa.Scalar], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of a block's runs, the run of each length that ends at each token, and text sizes.

    Hashes of single tokens are odd and all others even.
    """
    vocabulary = _unpack_sorted(block["vocabulary"])
    by_rank = np.empty_like(vocabulary)
    by_rank[_unpack(block["ranks"], np.uint32)] = vocabulary
    words, sizes = by_rank[_unpack(block["tokens"], np.uint32)], _unpack(block["sizes"], np.int64)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = np.empty((ORDER, len(words)), dtype=np.uint64)
    run = words.copy()
    for back in range(ORDER):
        if back:
            factor = np.uint64(pow(_FACTOR, back, 1 << 64))
            run[back:] += np.where(place[back:] >= back, words[:-back], _START) * factor
        keys[back] = mix(run + np.uint64(back)) >> np.uint64(64 - bits) | np.uint64(1)
        keys[back] -= np.uint64(back > 0)
    runs, at = np.unique(keys, return_inverse=True)
    return runs, at.reshape(keys.shape), sizes


def _blocks(texts: DataFrame) -> DataFrame:
    """Tokenize ``texts(text, in_target, in_background, kept)`` once, into blocks of whole texts."""
    binary = ["vocabulary", "ranks", "tokens", "sizes"]
    flags = ["in_target", "in_background"]

    def encode(batches):
        held, n, block = [], 0, TaskContext.get().partitionId() << 33

        def written():
            words, sizes, kept, *member = zip(*held)
            sizes, kept = np.concatenate(sizes), pa.concat_arrays(kept)
            member = [np.concatenate(m) for m in member]
            packed = _encode_block(np.concatenate(words), sizes)
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), *(pa.array([packed[c]], pa.binary()) for c in binary),
                 *(pa.array([_pack(m)], pa.binary()) for m in member),
                 *(pa.array([int(m @ x)]) for m in member for x in (sizes, np.ones_like(sizes))),
                 pa.array([int(sizes.sum())]),
                 pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept)], names=names)

        for batch in batches:
            column = dict(zip(batch.schema.names, batch.columns))
            member = [column[f].to_numpy(zero_copy_only=False).astype(np.int64) for f in flags]
            for part in text_slices(column["text"]):
                tokens = split_tokens(part)
                upto = slice(part.first, part.first + len(part))
                held.append((np.insert(tokens.hashes(), tokens.borders[1:], _END), tokens.counts + 1,
                             column["kept"].slice(part.first, len(part)), *(m[upto] for m in member)))
                n += len(held[-1][0])
                if n >= BLOCK_TOKENS:
                    yield written()
                    held, n, block = [], 0, block + 1
        if held:
            yield written()

    sums = [f"{m}_{x}" for m in MODELS for x in ("tokens", "texts")]
    names = ["block", *binary, *flags, *sums, "n_tokens", "kept"]
    schema = StructType(
        [StructField("block", LongType()), *(StructField(c, BinaryType()) for c in binary + flags),
         *(StructField(c, LongType()) for c in [*sums, "n_tokens"]),
         StructField("kept", ArrayType(texts.schema["kept"].dataType))])
    checkpoint_dir(texts.sparkSession)
    return texts.select("text", *flags, "kept").mapInArrow(encode, schema).checkpoint()


def _deal(hashes: np.ndarray, bits: int, buckets: int) -> list[slice]:
    """The part of sorted hashes of ``bits`` bits that falls into each bucket."""
    bucket = (np.ldexp(hashes.astype(np.float64), -bits) * buckets).astype(np.int64)
    # A hash just below the highest can be rounded up to it.
    border = np.searchsorted(np.minimum(bucket, buckets - 1), np.arange(buckets + 1))
    return [slice(a, b) for a, b in zip(border[:-1], border[1:])]


def _run_counts(blocks: DataFrame, buckets: int, bits: int) -> DataFrame:
    """How often all texts of each model hold the runs of each block: block, bucket, n_words, target, background.

    Each block sends every different run once, however many of its texts hold it, so a run that
    stands everywhere is no more than one record a block. Counts come back in the order of the runs.
    Every block asks every bucket, also without a run for it, and so learns the number of different
    tokens in all blocks: the sum of ``n_words`` over the buckets.
    """
    def ask(batches):
        for batch in batches:
            for i in range(len(batch)):
                block = {name: batch.column(name)[i] for name in batch.schema.names}
                runs, at, sizes = _block_runs(block, bits)
                counts = [np.bincount(at.ravel(), np.tile(np.repeat(_unpack(block[m], np.int64), sizes), ORDER),
                                      len(runs)).astype(np.int64) for m in ("in_target", "in_background")]
                spans = _deal(runs, bits, buckets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["block"].as_py()] * buckets), pa.array(range(buckets)),
                     pa.array([_pack_sorted(runs[s]) for s in spans], pa.binary()),
                     *(pa.array([_pack(c[s]) for s in spans], pa.binary()) for c in counts)],
                    names=["block", "bucket", "runs", *MODELS])

    def add_up(asked: pa.Table) -> pa.Table:
        runs = [_unpack_sorted(x) for x in asked["runs"]]
        borders = np.cumsum([len(r) for r in runs])[:-1]
        distinct, at = np.unique(np.concatenate(runs), return_inverse=True)
        answer = [asked["block"], asked["bucket"], pa.array([int((distinct & np.uint64(1)).sum())] * len(asked))]
        for m in MODELS:
            own = np.concatenate([_unpack(x, np.int64) for x in asked[m]])
            total = np.bincount(at, own, len(distinct)).astype(np.int64)
            answer.append(pa.array([_pack(x) for x in np.split(total[at], borders)], pa.binary()))
        return pa.table(answer, names=["block", "bucket", "n_words", *MODELS])

    return (blocks.select("block", "vocabulary", "ranks", "tokens", "sizes", "in_target", "in_background")
            .mapInArrow(ask, "block long, bucket long, runs binary, target binary, background binary")
            .groupBy("bucket").applyInArrow(
                add_up, "block long, bucket long, n_words long, target binary, background binary"))


def _losses(counts: np.ndarray, first: np.ndarray, size: int, texts: int, scale: float, n_words: int) -> np.ndarray:
    """-log P(token | tokens before) of each token, from the counts of the runs that end there.

    Each order is smoothed with the next lower one, which weighs as much as ``PRIOR`` observations;
    the lowest is smoothed with ``SHARE`` observations of each token of the vocabulary. ``first``
    marks the first token of each text; what stands before it has been seen once in each text.
    """
    chance = (counts[0] * scale + SHARE) / (size * scale + SHARE * n_words)
    for order in range(1, ORDER):
        # The run before a token, one shorter, ended at the token before it.
        before = np.where(first, texts, np.roll(counts[order - 1], 1)) * scale
        chance = (counts[order] * scale + PRIOR * chance) / (before + PRIOR)
    return -np.log(chance)


def _score(texts: DataFrame) -> DataFrame:
    """The columns in ``kept`` and ``lm`` of all ``texts`` where ``kept`` is not null."""
    blocks = _blocks(texts)
    sums = [c for c in blocks.columns if c.endswith(("_tokens", "_texts"))]
    # A single row.
    total = blocks.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums)).first().asDict()
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, total["n_tokens"] // BUCKET_TOKENS)
    # Whatever the size of the corpus, about one run in a million shares its hash with another. One bit more
    # tells single tokens from longer runs.
    bits = min(64, total["n_tokens"].bit_length() + 21)
    answers = _run_counts(blocks, buckets, bits)
    scales = {"target": 1.0, "background": total["target_tokens"] / max(total["background_tokens"], 1)}

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        answer = answer.sort_by("bucket")
        n_words = sum(answer["n_words"].to_pylist())
        _, at, sizes = _block_runs({c: block[c][0] for c in ("vocabulary", "ranks", "tokens", "sizes")}, bits)
        start = np.cumsum(sizes) - sizes
        first = np.zeros(at.shape[1], dtype=bool)
        first[start] = True
        means = []
        for m in MODELS:
            counts = np.concatenate([_unpack(x, np.int64) for x in answer[m]])[at]
            loss = _losses(counts, first, total[f"{m}_tokens"], total[f"{m}_texts"], scales[m], n_words)
            # The end of a text is no token of it.
            loss[start + sizes - 1] = 0
            means.append(np.add.reduceat(loss, start) / np.maximum(sizes - 1, 1))
        kept = block["kept"].combine_chunks().flatten()
        return pa.table([kept, sizes - 1, *means], names=["kept", *LM[:3]]).filter(kept.is_valid())

    schema = StructType([StructField("kept", texts.schema["kept"].dataType), StructField(LM[0], LongType()),
                         *(StructField(c, DoubleType()) for c in LM[1:3])])
    scored = (blocks.select("block", "vocabulary", "ranks", "tokens", "sizes", "kept").groupBy("block")
              .cogroup(answers.groupBy("block")).applyInArrow(score, schema))
    return scored.select("kept.*", F.struct(
        *LM[:3], (F.col("target_loss") - F.col("background_loss")).alias(LM[3])).alias("lm"))


def score_texts(docs: DataFrame, target: DataFrame, background: DataFrame) -> DataFrame:
    """``docs`` with a struct ``lm``: n_tokens, target_loss, background_loss and difference.

    The models are those of the texts of ``target`` and ``background``. The losses are means in
    nats per token. Texts without a token, null and empty ones included, have n_tokens 0 and
    losses 0. Every row stays, with all its columns; a column named ``lm`` is replaced.
    """
    kept = F.struct(*(F.col("`" + c.replace("`", "``") + "`") for c in docs.columns if c != "lm"))
    scored = docs.select("text", F.lit(False).alias("in_target"), F.lit(False).alias("in_background"),
                         kept.alias("kept"))
    nothing = F.lit(None).cast(scored.schema["kept"].dataType)
    models = [texts.select("text", F.lit(texts is target).alias("in_target"),
                           F.lit(texts is not target).alias("in_background"), nothing.alias("kept"))
              for texts in (target, background)]
    return _score(scored.unionAll(models[0]).unionAll(models[1]))


def document_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document resembles the documents labelled good than all of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    if good.count() <= BROADCAST_IDS:
        # So that no text is shuffled.
        good = F.broadcast(good)
    texts = docs.join(good, "doc_id", "left").select(
        "text", F.coalesce("good", F.lit(False)).alias("in_target"), F.lit(True).alias("in_background"),
        F.struct("doc_id").alias("kept"))
    return _score(texts).select("doc_id", "lm.*")
