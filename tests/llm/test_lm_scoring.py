import math
import random
from collections import Counter

import pyarrow as pa

from pyspark.sql import functions as F

from signalframe.llm import lm_scoring
from signalframe.llm.lm_scoring import document_lm_scores, score_texts, split_tokens
from signalframe.llm.words import text_slices
from tests.llm.conftest import ascii_lower

GOOD = "the cat sat on the mat and the dog ran to the cat "
OTHER = "zq xx 99 || ## qz xq zz || 17 "


def test_texts_like_the_target_score_lower(spark, make_docs, save_docs):
    texts = [GOOD * 3, OTHER * 3] * 20 + ["the dog sat", "xx zz || 99", None, "", "abc", OTHER * 20000]
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(40)], "doc_id long, quality int")
    rows = sorted(document_lm_scores(
        spark, save_docs(documents=make_docs(texts), labels=labels)).collect())
    assert len(rows) == len(texts)
    assert rows[40].difference < 0 < rows[41].difference
    assert [r.n_tokens for r in rows[40:45]] == [3, 4, 0, 0, 1]
    for r in rows:
        assert abs(r.target_loss - r.background_loss - r.difference) < 1e-9


def plain_model(texts, vocabulary):
    """P(word | two words before) of an interpolated trigram model, from plain counts."""
    runs = Counter()
    for text in texts:
        words = ["<", "<", *ascii_lower(text).split(), ">"]
        for i in range(2, len(words)):
            runs.update((tuple(words[i - n:i + 1]) for n in range(3)))
            runs.update(("before", *words[i - n:i]) for n in range(3))

    def chance(scale, *run):
        lower = 1 / len(vocabulary) if len(run) == 1 else chance(scale, *run[1:])
        weight = 0.1 * len(vocabulary) if len(run) == 1 else 5
        return (runs[run] * scale + weight * lower) / (runs["before", *run[:-1]] * scale + weight)

    return chance, runs["before",]


def test_losses_equal_a_plain_model(spark, make_docs, monkeypatch):
    # Small blocks, so that runs are added up over several.
    monkeypatch.setattr(lm_scoring, "BLOCK_TOKENS", 50)
    draw = random.Random(3)
    texts = [" ".join(draw.choices("a b c d E e été".split(), k=draw.randrange(30))) for _ in range(60)]
    target, background, docs = texts[:15], texts[10:50], texts[5:] + [None, "new words a b"]
    vocabulary = {w for t in [*texts, "new words"] for w in ascii_lower(t).split()} | {">"}
    (good, good_size), (other, other_size) = (plain_model(t, vocabulary) for t in (target, background))
    scale = good_size / other_size
    for before in ["<", "<"], ["<", "a"], ["a", "b"], ["new", "a"]:
        assert abs(sum(good(1, *before, w) for w in vocabulary) - 1) < 1e-9
        assert abs(sum(other(scale, *before, w) for w in vocabulary) - 1) < 1e-9
    rows = score_texts(make_docs(docs), make_docs(target), make_docs(background)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(docs)))
    for r in rows:
        words = ["<", "<", *ascii_lower(docs[r.doc_id]).split()]
        n = len(words) - 2
        assert r.lm.n_tokens == n
        for found, chance, s in (r.lm.target_loss, good, 1), (r.lm.background_loss, other, scale):
            expected = -sum(math.log(chance(s, *words[i:i + 3])) for i in range(n)) / max(n, 1)
            assert abs(found - expected) < 1e-9


def test_texts_of_the_same_shape_differ_by_their_words(spark, make_docs):
    good, other = ["pay 17 now", "猫喜欢吃鱼", "no cat is on it"], ["pay 42 now", "狗追着汽车", "on it is no cat"]
    target = make_docs(good * 5)
    rows = score_texts(make_docs(good + other), target, make_docs((good + other) * 5)).collect()
    scores = {r.text: r.lm.difference for r in rows}
    for a, b in zip(good, other):
        assert scores[a] < -0.1 and scores[a] < scores[b] - 0.5, (a, b, scores)


def test_tokens():
    texts = ["It's 3.14...", "", "naïve мир", "猫 喜欢", "ไทย", " \x00a\x7f", "a", "b😀😀", "한국 말", "é"]
    part = next(text_slices(pa.array(texts)))
    tokens = split_tokens(part)
    found = [bytes(part.data[a:b]).decode() for a, b in zip(tokens.start, tokens.end)]
    assert [found[a:b] for a, b in zip(tokens.borders, tokens.borders[1:])] == [
        ["It", "'", "s", "3", ".", "14", "..."], [], ["naïve", "мир"], ["猫", "喜", "欢"], ["ไ", "ท", "ย"],
        ["a"], ["a"], ["b", "😀", "😀"], ["한국", "말"], ["é"]]


def test_clashing_columns_and_empty_tables(spark, make_docs):
    docs = make_docs([(None, GOOD), (1, GOOD), (1, GOOD)]).withColumnRenamed("lang", "lm")
    docs = docs.withColumnRenamed("source", "the.source")
    scored = score_texts(docs, docs.limit(0), docs)
    assert scored.columns == ["doc_id", "text", "the.source", "n_chars", "lm"]
    assert scored.where("lm.n_tokens > 0").count() == 3
    assert score_texts(docs.limit(0), docs.limit(0), docs).count() == 0
    assert score_texts(docs.limit(0), docs.limit(0), docs.limit(0)).count() == 0


def test_every_block_learns_how_many_different_tokens_there_are(spark, make_docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_TOKENS", 4)
    docs = make_docs(["a b c d", "a a a a", "e f a b", "g"])
    blocks = lm_scoring._blocks(docs.select(
        "text", F.lit(True).alias("in_target"), F.lit(True).alias("in_background"), F.struct("doc_id").alias("kept")))
    found = lm_scoring._run_counts(blocks, 50, 40).groupBy("block").agg(F.sum("n_words").alias("n")).collect()
    # Seven words and the end of a text.
    assert len(found) > 1 and {r.n for r in found} == {8}
