from signalframe.llm.licenses import EXACT_PHRASES, LICENSE_WORDING, NAMING_WORDS, license_scan
from tests.llm.conftest import alphanumeric_words

TEXTS = [
    None, "", "   ", "cc", "CC BY", "cc by cc-by, Cc\nBy 4.0 x", "cc  é by", "All rights reserved.",
    "the GNU General Public License, all rights all rights reserved",
    "Licensed under the Apache License, Version 2.0.", "Released under the MIT License.",
    "Released now under the famous MIT License.", "released of the mit and license under",
    "word " * 3000 + "cc by " * 500 + "general public license",
    "rights reserved all", "Licensed under CC BY-NC 4.0.", "CC BY",
]


def brute(text):
    words = alphanumeric_words(text)
    places = []
    for label, phrase in EXACT_PHRASES.items():
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({k for _, k in places})))


def test_exact_phrases_match_a_plain_search(spark, make_docs, save_docs):
    rows = license_scan(spark, save_docs(documents=make_docs(TEXTS))).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert tuple(r)[1:6] == brute(TEXTS[r.doc_id]), TEXTS[r.doc_id]
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert 0 <= r.score <= 1


def test_wording_is_found_with_words_inserted(spark, make_docs, save_docs):
    rows = {r.doc_id: r for r in license_scan(
        spark, save_docs(documents=make_docs(TEXTS))).collect()}
    assert rows[9].labels == "apache-2.0"
    assert rows[10].labels == "mit" and rows[10].score == 1
    assert rows[11].labels == "mit"
    assert rows[15].labels == "cc-by,cc-by-nc"
    assert rows[12].labels == ""


def test_one_changed_word_is_tolerated_unless_it_names_the_license(spark, make_docs, save_docs):
    texts, labels = ["Licensed under the Apache License 2.0"], ["apache-2.0"]
    for label, phrase in LICENSE_WORDING.items():
        words = phrase.split()
        for i in range(1, len(words) - 1):
            for new in (["other"], [], [words[i], "other"]):
                texts.append(" ".join(words[:i] + new + words[i + 1:]))
                named = words[i] != NAMING_WORDS.get(label) or words[i] in new
                labels.append(label if named else None)
    texts += ["released under the bsd license", "gnu general public license", "licensed under cc by 4 0"]
    labels += [None] * 3
    rows = license_scan(spark, save_docs(documents=make_docs(texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert set(r.labels.split(",")) & set(LICENSE_WORDING) == {labels[r.doc_id]} - {None}, texts[r.doc_id]


def test_empty_table_and_repeated_ids(spark, make_docs, save_docs):
    docs = make_docs([(1, "cc"), (1, "by cc by"), (1, "cc by")]).withColumnRenamed("source", "gram")
    rows = license_scan(spark, save_docs(documents=docs)).collect()
    assert sorted(r.n_base for r in rows) == [0, 1, 1]


def test_no_documents(spark, make_docs, save_docs):
    assert license_scan(spark, save_docs(documents=make_docs([]))).count() == 0
