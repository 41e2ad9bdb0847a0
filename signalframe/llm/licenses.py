"""License scan: find license wording in texts by diagonal voting.

Pairs of words of every text are hashed and joined to the positions where the same
pair stands in a library of license phrases. A match votes for its diagonal: position
in the text minus position in the phrase. An unbroken quotation puts all its votes on
one diagonal; inserted or missing words move the later votes to a neighbouring one. So
votes are counted per diagonal, diagonals a few words apart are merged into one span,
and a span counts when it holds enough of the phrase's words.

A pair is two neighbours, or two words around one that was changed or left out. So one
changed word costs a phrase that word only, not the words beside it. The word that names
the license must be there: "released under the BSD license" is not the MIT license.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalframe.llm.words import gram_fits, gram_hashes, mix, split_words, text_slices
from signalframe.sources.tables import table_path

GRAM_WORDS = 2
_AROUND = np.uint64(0x9FB21C651E98DF25)

# Short names of licenses; these must stand in a text word for word.
EXACT_PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Typical wording of licenses; a few changed words are tolerated.
LICENSE_WORDING = {
    "agpl": "gnu affero general public license",
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification"
           " are permitted provided that the following conditions are met",
    "cc0": "creative commons zero universal public domain dedication",
    "cc-by-nc": "licensed under cc by nc",
    "cc-by-sa": "creative commons attribution sharealike license",
    "lgpl": "gnu lesser general public license",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of"
                " this software and associated documentation files",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
}

# The word of a wording that tells its license from others worded alike.
NAMING_WORDS = {
    "agpl": "affero", "apache-2.0": "apache", "cc0": "zero", "cc-by-nc": "nc", "cc-by-sa": "sharealike",
    "lgpl": "lesser", "mit": "mit", "mpl-2.0": "mozilla",
}

# A phrase library is broadcast, so its size is checked.
MAX_LIBRARY_WORDS = 1_000_000


def _pairs_around(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A hash of each two words that stand around another one."""
    return mix(mix(before + _AROUND) + after)


def phrase_library(spark: SparkSession, exact: dict[str, str] | None = None,
                   wording: dict[str, str] | None = None,
                   naming: dict[str, str] | None = None) -> DataFrame:
    """Word pairs of the phrases: gram, phrase, label, place, step, reach, size, name, exact.

    The pair stands at ``place`` and ``place + step`` of the phrase, and ``reach`` words
    apart in a text. ``size`` is the phrase's number of words, ``name`` the place of its
    naming word, if it has one.
    """
    exact = EXACT_PHRASES if exact is None else exact
    wording = LICENSE_WORDING if wording is None else wording
    naming = NAMING_WORDS if naming is None else naming
    phrases = [(k, v, True) for k, v in exact.items()] + [(k, v, False) for k, v in wording.items()]
    rows, total = [], 0
    for number, (label, text, whole) in enumerate(phrases):
        hashes = split_words(next(text_slices(pa.array([text])))).hashes()
        if len(hashes) < GRAM_WORDS:
            raise ValueError(f"a phrase needs at least {GRAM_WORDS} words: {text!r}")
        total += len(hashes)
        name = None
        if not whole and label in naming:
            word = split_words(next(text_slices(pa.array([naming[label]])))).hashes()
            places = np.flatnonzero(np.isin(hashes, word))
            if not len(places):
                raise ValueError(f"the naming word {naming[label]!r} is not in {text!r}")
            name = int(places[0])
        pairs = [(gram_hashes(hashes, GRAM_WORDS), 1, 1)]
        if not whole:
            # Around a word that the text leaves out, and around one that it changes.
            pairs += [(gram_hashes(np.stack([hashes[:-2], hashes[2:]], 1).ravel(), GRAM_WORDS)[::2], 2, 1),
                      (_pairs_around(hashes[:-2], hashes[2:]), 2, 2)]
        rows += [(int(g), number, label, place, step, reach, len(hashes), name, whole)
                 for grams, step, reach in pairs for place, g in enumerate(grams.view(np.int64))]
        if name == len(hashes) - 1:
            # A naming word at the end has one neighbour only, so a word may stand between them.
            gram = _pairs_around(hashes[-2:-1], hashes[-1:]).view(np.int64)[0]
            rows.append((int(gram), number, label, name - 1, 1, 2, len(hashes), name, whole))
    if total > MAX_LIBRARY_WORDS:
        raise ValueError(f"the phrase library has {total} words; at most {MAX_LIBRARY_WORDS} fit")
    return spark.createDataFrame(
        rows, "gram long, phrase int, label string, place int, step int, reach int, size int, name int,"
              " exact boolean")


def _grams(batches):
    """A row for every word pair, and one with a null gram for every text, with its word count."""
    names = ["row", "gram", "at", "n_words", "doc_id"]
    for batch in batches:
        rows, texts, ids = batch.columns
        for part in text_slices(texts):
            words = split_words(part)
            hashes, text_of_word = words.hashes(), words.text_of_word()
            own = rows.slice(part.first, len(part))
            for size, grams in ((GRAM_WORDS, gram_hashes(hashes, GRAM_WORDS)), (3, _pairs_around(hashes[:-2], hashes[2:]))):
                fits = np.flatnonzero(gram_fits(words, size))
                text = text_of_word[fits]
                yield pa.RecordBatch.from_arrays(
                    [own.take(pa.array(text)), pa.array(grams.view(np.int64)[fits]),
                     pa.array(fits - words.borders[text]), pa.nulls(len(fits), pa.int64()),
                     pa.nulls(len(fits), ids.type)], names=names)
            yield pa.RecordBatch.from_arrays(
                [own, pa.nulls(len(part), pa.int64()), pa.nulls(len(part), pa.int64()),
                 pa.array(words.counts), ids.slice(part.first, len(part))], names=names)


def find_license_spans(docs: DataFrame, library: DataFrame, max_shift: int = 3,
                       min_share: float = 0.75) -> DataFrame:
    """License spans of each text of ``docs(doc_id, text)``.

    Returns one row per input row: doc_id, n_words and ``spans``, an array of (label,
    exact, first_word, last_word, share). ``max_shift`` is how many words may be
    inserted or left out at one point of a phrase; ``min_share`` is the share of its
    words that must be found, its naming word among them. Exact phrases need all of them
    on one diagonal.

    A null or empty text has no words and no spans. Null and repeated doc_ids keep
    their rows. Other columns are ignored.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "text", "doc_id")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    grams = numbered.mapInArrow(
        _grams, f"row long, gram long, at long, n_words long, doc_id {id_type}")
    # Texts without a match keep their row with the word count.
    votes = (
        grams.join(F.broadcast(library), "gram", "left")
        .where("phrase IS NOT NULL OR n_words IS NOT NULL")
        .withColumn("diagonal", F.col("at") - F.col("place"))
        .repartition("row")
        .groupBy("row", "phrase", "label", "exact", "size", "name", "diagonal")
        .agg(F.first("doc_id", ignorenulls=True).alias("doc_id"),
             F.max("n_words").alias("n_words"),
             F.array_union(F.collect_set("place"), F.collect_set(F.col("place") + F.col("step"))).alias("places"),
             F.min("at").alias("first_at"), F.max(F.col("at") + F.col("reach")).alias("last_at"))
    )
    # Neighbouring diagonals of a phrase form one span.
    near = Window.partitionBy("row", "phrase").orderBy("diagonal")
    before = F.lag("diagonal").over(near)
    new = F.col("exact") | before.isNull() | (F.col("diagonal") - before > max_shift)
    found = F.array_distinct(F.flatten(F.collect_list("places")))
    spans = (
        votes.withColumn("span", F.sum(F.when(new, 1).otherwise(0)).over(near))
        .groupBy("row", "phrase", "label", "exact", "size", "name", "span")
        .agg(F.first("doc_id", ignorenulls=True).alias("doc_id"),
             F.max("n_words").alias("n_words"),
             (F.size(found) / F.col("size")).alias("share"),
             F.coalesce(F.array_contains(found, F.col("name")), F.lit(True)).alias("named"),
             F.min("first_at").alias("first_word"),
             F.max("last_at").alias("last_word"))
    )
    good = F.col("named") & (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(min_share))
    return spans.groupBy("row").agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.collect_list(F.when(good, F.struct(
            "label", "exact", "first_word", "last_word", "share"))).alias("spans")).drop("row")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License wording in every document.

    n_base, first_word, last_word and base_labels describe the exact phrases;
    labels also has the licenses found by their wording. score is the largest
    share of a phrase found.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = find_license_spans(docs, phrase_library(spark))
    base = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base.first_word")).alias("first_word"),
        F.array_max(F.col("base.first_word")).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.col("spans.share")), F.lit(0.0)).alias("score"))
