import re

import pytest

from signalframe.llm.quality_rules import (
    passes, quality_ledger, rule_ablation, score_quality_rules,
)

PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None, "", " \n ", "a b c", "a a a a", "a b c a b c", "x y z w\nx y z w\n\n \n q", PROSE,
    "Größe | ä & <b>\n" * 30, "a b\ta\nb a\x0bb  a b \r", "buy now " * 40000, PROSE + " $ # % " * 20,
    "a b c d a b c e b c d", "    a", "v " * 49, PROSE + "\n" + PROSE,
]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, again = set(), set()
    for w in windows:
        (again if w in seen else seen).add(w)
    covered = {j for i, w in enumerate(windows) if w in again for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), n < 50 or 100 * len(covered) > 50 * n)


def test_measurements_match_a_plain_count(spark, make_docs, save_docs):
    rows = score_quality_rules(spark, save_docs(documents=make_docs(TEXTS))).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert tuple(r)[1:7] == brute(TEXTS[r.doc_id]), repr(TEXTS[r.doc_id])[:80]
        assert not (r.base_failed and r.kept)
    assert {r.doc_id for r in rows if r.kept} == {7}


def test_ablation_counts(spark, make_docs):
    ledger = quality_ledger(make_docs(TEXTS))
    got = {r.rule: (r.n_failed, r.n_only) for r in rule_ablation(ledger, "v1").collect()}
    marks = [r.quality for r in ledger.collect()]
    assert got["few_words"] == (sum(m.n_words < 50 for m in marks),
                                sum(m.failures == 1 for m in marks))
    assert got["many_symbols"][0] == sum(5 * m.n_symbols > m.n_words for m in marks)


@pytest.mark.parametrize("name", ["quality", "words", "row"])
def test_clashing_columns_and_empty_tables(make_docs, name):
    docs = make_docs([PROSE, PROSE]).withColumnRenamed("source", name)
    out = quality_ledger(docs)
    assert out.where(passes("v1")).count() == 2
    assert "text" in out.columns
    assert quality_ledger(docs.limit(0)).count() == 0
