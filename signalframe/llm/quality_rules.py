"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per text. Its measurement is stored in a column and
its outcome in one bit of ``failures``. A policy is a named, versioned choice of
rules, that is a bit mask. Whether a text passes a policy, how many texts each rule
rejects and what dropping one rule would bring back are then bitwise questions on the
stored ledger, and no text is read again. All of it is Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.sources.tables import table_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A text fails when ``fails``, SQL over the measurements, is true."""

    bit: int
    name: str
    fails: str


# Bits are never reused, so that old ledgers keep their meaning.
RULES = (
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "5 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "n_lines >= 5 AND 2 * n_dup_lines > n_lines"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)

# The rules that each version of the policy applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "odd_word_length"),
}

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << r.bit for r in RULES if r.name in POLICIES[policy])


# Each three-word window of a text as one number: its hash in the high bits, its
# position in the low ones, as many as the number of words needs. Sorted, so that
# equal windows are neighbours.
_WINDOWS = """
    CASE WHEN n_words < 4 THEN array() ELSE sort_array(transform(
        sequence(0, n_words - 3),
        i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) + i)) END"""

# Positions of the windows that occur twice or more, in text order.
_REPEATED = """
    sort_array(transform(
        filter(windows, (w, i) ->
            shiftright(w, bits) = shiftright(get(windows, i - 1), bits)
            OR shiftright(w, bits) = shiftright(get(windows, i + 1), bits)),
        w -> w & (shiftleft(1L, bits) - 1)))"""

# Words in those windows; a word in several windows counts once.
_COVERED = """
    aggregate(repeated, named_struct('n', 0L, 'last', -3L),
              (so_far, at) -> named_struct('n', so_far.n + least(3L, at - so_far.last), 'last', at),
              so_far -> so_far.n)"""


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``quality``: the measurements and the failure bits.

    Measured are n_words; word_chars, the characters in words; n_symbols; n_lines, the
    lines that hold a word; n_dup_lines, those equal to an earlier line; and
    n_repeat_words, the words in three-word windows that the text holds twice or more.

    A null or empty text measures 0 throughout and so fails for its few words. Every
    input row stays, with all its columns; a column named ``quality`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    ledger = (
        docs.select(
            F.struct(*docs.columns).alias("row"),
            F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
            lines.alias("lines"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
        .select(
            "row", "words", "n_symbols", F.size("words").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
        .withColumn("bits", F.length(F.bin("n_words")))
        .withColumn("windows", F.expr(_WINDOWS))
        .withColumn("repeated", F.expr(_REPEATED))
        .withColumn("n_repeat_words", F.expr(_COVERED))
        .withColumn("n_words", F.col("n_words").cast("long"))
        .select("row", *MEASUREMENTS)
    )
    failures = sum((F.when(F.expr(r.fails), 1 << r.bit).otherwise(0) for r in RULES), F.lit(0))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "quality"]
    # Filters on the ledger stop at the metrics; below them, each rule would measure anew.
    return ledger.withColumn("failures", failures.cast("long")).select(
        *kept, F.struct(*MEASUREMENTS, "failures").alias("quality")).observe(
        "quality_rules", F.count("*").alias("texts"),
        F.count_if(F.col("quality.failures") != 0).alias("with_failures"))


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does to a ledger.

    One row per rule: n_failed, the texts that fail it, and n_only, the texts that
    fail no other rule of the policy and would come back without it.
    """
    mask = policy_mask(policy)
    bits = F.col("quality.failures").bitwiseAND(F.lit(mask))
    counts = ledger.groupBy(bits.alias("bits")).count()
    rules = F.explode(F.array(*(
        F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
        for r in RULES if r.name in POLICIES[policy])))
    return (
        counts.select("bits", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))
                   .otherwise(0)).alias("n_failed"),
             F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))
                   .otherwise(0)).alias("n_only"))
    )


def passes(policy: str):
    """Whether a ledger row fails no rule of the policy."""
    return F.col("quality.failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def score_quality_rules(spark: SparkSession, tables_dir: str, policy: str = "v1") -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return quality_ledger(docs).select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols",
        "quality.n_dup_lines", "quality.n_repeat_words",
        (~passes("base")).alias("base_failed"), passes(policy).alias("kept"),
        "quality.failures")
