"""Token counts of texts with a tokenizer compiled to a finite-state transducer.

Byte-pair encoding looks global, since each merge depends on all earlier ones. But the
last token of every prefix of a word is fixed by the tokens that can end there and by
which pairs of tokens may stand side by side. So reading a byte needs only the last
tokens of those prefixes from which a longer token may still arise. That is a finite
state. Each transition is annotated with the tokens that are certain by then.
States are built when a text first reaches them.

Texts are cut into chunks. A chunk's map tells what it adds for any state it may be
entered in: only the characters up to its first word border depend on that. Maps compose
associatively, so they are combined in a prefix scan of neighbouring pairs.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.sources.tables import table_path

CHUNK_CHARS = 1 << 16
# Beyond these, a task forgets what it has built and starts anew.
MAX_TRANSITIONS = 1_000_000
MAX_PIECES = 500_000

# The pieces in which byte-level vocabularies of this kind are applied.
PIECE = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# No piece goes on from a character to white space after it.
BORDER = regex.compile(r"(?<=\S)(?=\s)")


def _byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself where it prints."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class WordTransducer:
    """Counts the byte-pair tokens of a word, byte by byte."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        letters = _byte_letters()
        self.rank = {tuple(pair): k for k, pair in enumerate(merges)}
        self.text = {t: k for k, t in vocabulary.items()}
        # Prefix tree of the tokens: nodes are dicts by byte, with the token under None.
        self.tree: dict = {}
        for token, number in vocabulary.items():
            node = self.tree
            for letter in token:
                node = node.setdefault(letters[letter], {})
            node[None] = number
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        start = ((id(self.tree), None, 0),)
        self.nodes = {id(self.tree): self.tree}
        self.states = {start: 0}
        self.live = [start]
        self.steps: dict[int, tuple[int, int]] = {}

    def may_meet(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' text is just these two tokens."""
        if (left, right) not in self.neighbours:
            parts = list(self.text[left] + self.text[right])
            while len(parts) > 1:
                ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
                best = min(ranks)
                if best == len(self.rank):
                    break
                k = ranks.index(best)
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            self.neighbours[left, right] = parts == [self.text[left], self.text[right]]
        return self.neighbours[left, right]

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the tokens that are certain when it is reached."""
        live, last, count = [], None, 0
        for node, before, tokens in self.live[state]:
            child = self.nodes[node].get(byte)
            if child is None:
                continue
            token = child.get(None)
            if token is not None and (before is None or self.may_meet(before, token)):
                last, count = token, tokens + 1
            if len(child) > (token is not None):
                self.nodes[id(child)] = child
                live.append((id(child), before, tokens))
        live.append((id(self.tree), last, count))
        certain = min(tokens for _, _, tokens in live)
        key = tuple((node, before, tokens - certain) for node, before, tokens in live)
        if key not in self.states:
            self.states[key] = len(self.live)
            self.live.append(key)
        return self.states[key], certain

    def count(self, word: bytes) -> int:
        if len(self.steps) > MAX_TRANSITIONS:
            self.reset()
        state = total = 0
        for byte in word:
            move = self.steps.get(state << 8 | byte)
            if move is None:
                move = self.steps[state << 8 | byte] = self._step(state, byte)
            state, certain = move
            total += certain
        return total + self.live[state][-1][2]


class ChunkMap(NamedTuple):
    """What a chunk adds: ``tokens`` between its borders, and the open text at both ends.

    Without a border, all of the chunk is in ``head`` and ``tail`` is None.
    """

    head: str
    tokens: int
    tail: str | None


class TokenCounter:
    """Token counts for a byte-level BPE vocabulary file in JSON format."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        kind, before = model["model"]["type"], model["pre_tokenizer"] or {}
        if (kind, before.get("type"), before.get("add_prefix_space"), model["normalizer"]) != (
                "BPE", "ByteLevel", False, None):
            raise ValueError("not a plain byte-level BPE tokenizer")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.words = WordTransducer(model["model"]["vocab"], merges)
        special = sorted((t["content"] for t in model["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def _piece(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            n = self.words.count(piece.encode())
            if len(piece) <= 64:
                if len(self.known) >= MAX_PIECES:
                    self.known.clear()
                self.known[piece] = n
        return n

    def count_words(self, text: str) -> int:
        """Tokens of text that starts and ends at a border; a special token counts one."""
        plain = self.special.split(text)
        return len(plain) - 1 + sum(
            self._piece(m) for part in plain for m in PIECE.findall(part))

    def map_chunk(self, text: str) -> ChunkMap:
        first = BORDER.search(text)
        if first is None:
            return ChunkMap(text, 0, None)
        last = first.start()
        for step in (256, len(text)):  # the last border is mostly near the end
            for border in BORDER.finditer(text, max(last, len(text) - step)):
                last = border.start()
            if last > first.start():
                break
        return ChunkMap(text[:first.start()], self.count_words(text[first.start():last]), text[last:])

    def join(self, a: ChunkMap, b: ChunkMap | None) -> ChunkMap:
        """The map of two neighbouring chunks; a border may lie just between them."""
        if b is None:
            return a
        if a.tail is None and b.tail is None:
            return self.map_chunk(a.head + b.head)
        if a.tail is None:
            edge = self.map_chunk(a.head + b.head)
            if edge.tail is None:
                return ChunkMap(edge.head, b.tokens, b.tail)
            return ChunkMap(edge.head, edge.tokens + self.count_words(edge.tail) + b.tokens, b.tail)
        if b.tail is None:
            edge = self.map_chunk(a.tail + b.head)
            return ChunkMap(a.head, a.tokens, edge.head) if edge.tail is None else ChunkMap(
                a.head, a.tokens + self.count_words(edge.head) + edge.tokens, edge.tail)
        return ChunkMap(a.head, a.tokens + self.count_words(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return self.count_words(text)
        maps = [self.map_chunk(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self.join(a, b) for a, b in zip_longest(maps[::2], maps[1::2])]
        return self.count_words(maps[0].head) + maps[0].tokens + self.count_words(maps[0].tail or "")


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_count(spark: SparkSession, tokenizer_file: str | None = None):
    """A function of a text column: its number of tokens, 0 for null.

    ``tokenizer_file`` is read once, on the driver. It defaults to byte_bpe_50k.json in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(shared.value)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark)("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
