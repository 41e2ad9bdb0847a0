import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from signalframe.llm import tokenizer_alignment as module
from signalframe.llm.tokenizer_alignment import align_tokenizers, document_token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [None, "", " ", "Hello there", "Hello there", "hello  there, Überraschung 日本語!", "a▁b",
         "<|endoftext|> <s> plain", "tab\tline\n\n end ", "x\x00y 🙂", "unbelievable antidisestablishment",
         "spam and eggs " * 400] + ["Hello world"] * 30


def byte_ranges(ids, pieces):
    at, out = 0, []
    for i in ids:
        out.append((i, at, at + len(pieces(i))))
        at = out[-1][2]
    return out, b"".join(map(pieces, ids))


def brute(texts):
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(x): x for x in plain}
    letter |= {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}
    bytes_a = lambda i: bytes(letter[c] for c in a.id_to_token(i))
    bytes_b = lambda i: (bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i)
                         else b.id_to_piece(i).replace("▁", " ").encode())
    links, rows, docs = [], [], defaultdict(set)
    for n, text in enumerate(texts):
        text = text or ""
        left, one = byte_ranges(a.encode(" " + text, add_special_tokens=False).ids, bytes_a)
        right, two = byte_ranges(b.encode(text), bytes_b)
        if not text or one != (" " + text).encode() or two != one:
            left = right = []
        own = [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]
        for pair in own:
            docs[pair].add(n)
        groups, start = [], 0
        for end in sorted({e for *_, e in left} & {e for *_, e in right}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end)
                                   for side in (left, right)))
            start = end
        links.append(own)
        rows.append((n, len(left), len(right), len(groups), len(own),
                     hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    highest = Counter()
    for (i, _), held in docs.items():
        highest[i] = max(highest[i], len(held))
    return [(*r[:5], sum(len(docs[p]) == highest[p[0]] for p in own), sum(len(docs[p]) for p in own), r[5])
            for r, own in zip(rows, links)]


@pytest.mark.parametrize("records, chars", [(1 << 20, 1 << 20), (50, 20)])
def test_matches_a_plain_alignment(spark, make_docs, monkeypatch, records, chars):
    monkeypatch.setattr(module, "RUN_RECORDS", records)
    monkeypatch.setattr(module, "SLICE_CHARS", chars)
    monkeypatch.setattr(module, "FAN_IN", 3)
    monkeypatch.setattr(module, "BUCKETS", 2)  # so that several tasks share a bucket
    got = align_tokenizers(make_docs(TEXTS).repartition(3), A, B).collect()
    assert sorted(map(tuple, got)) == brute(TEXTS)


def test_odd_ids_and_empty_table(spark, make_docs):
    docs = make_docs([(None, "one two"), (4, "one two"), (4, "one two")]).withColumnRenamed("lang", "pairs")
    rows = align_tokenizers(docs, A, B).collect()
    assert sorted((str(r.doc_id), r.count_sum) for r in rows) == [("4", 6), ("4", 6), ("None", 6)]
    assert align_tokenizers(docs.limit(0), A, B).count() == 0


def test_job_aligns_every_document(spark, make_docs, save_docs):
    rows = document_token_alignment(spark, save_docs(documents=make_docs(TEXTS[:8]))).collect()
    assert sorted(map(tuple, rows)) == brute(TEXTS[:8])
