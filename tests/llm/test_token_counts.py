import os
import random

import pytest
from tokenizers import Tokenizer

from signalframe.llm import token_counts
from signalframe.llm.token_counts import TokenCounter, document_token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
rnd = random.Random(3)
SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de".split()
PROSE = " ".join("".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 6))) for _ in range(4000))
NOISE = "".join(rnd.choices("aab 'sét\n\t 12,.<|>中文 \u0085 🙂'll", k=6000))
TEXTS = [
    None, "", " ", "  \n ", "Hello world", "it's  we'll\n\n go ", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>",
    PROSE, NOISE, "x" * 5000, "=" * 3000 + " " * 900 + "a", "über 1234567 ½ ³ \x1c \x00 ​",
    PROSE.replace(" ", ""), " a" * 300,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


@pytest.mark.parametrize("chunk", [1 << 16, 37, 500])
def test_equals_the_tokenizer_library(monkeypatch, tokenizer, chunk):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk)
    with open(FILE, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    for text in TEXTS[1:]:
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False)), text[:60]


def test_documents(spark, make_docs, save_docs, tokenizer):
    rows = document_token_counts(spark, save_docs(documents=make_docs(TEXTS))).collect()
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False))
        assert tuple(r)[1:] == (len(text.encode()), n, n > 512)
    assert len(rows) == len(TEXTS)


def test_every_character_is_split_alike(tokenizer):
    with open(FILE, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    points = [c for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    wrong = [hex(c) for c in points
             if counter.count(f"a{chr(c)} {chr(c)}b1") != len(tokenizer.encode(f"a{chr(c)} {chr(c)}b1").ids)]
    assert not wrong
