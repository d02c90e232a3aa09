"""Quality rules: a table of thresholds compiled into one projection over whole texts.

Each rule names a measure, written as a SQL expression over the counts of a text, and the
range it must lie in.  The table becomes columns of one projection of built-in functions, with
no user function and no shuffle.

Words are runs of anything but ASCII white space.  Defined cases: a null text has no words and
is not kept.  Rows are judged on their own, so repeated rows and ids get equal results, and
other columns are not read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Keep a text only if ``low <= measure <= high``."""
    name: str
    measure: str
    low: float
    high: float


#: Very common words of the corpus languages (English, French, German, Spanish).
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "with", "was", "on", "it",
              "le", "la", "les", "de", "et", "des", "un", "une", "que", "pour", "dans", "est",
              "der", "die", "das", "und", "zu", "den", "mit", "von", "ist", "ein", "nicht", "im",
              "el", "los", "las", "y", "en", "del", "por", "con", "una", "se", "al", "es")

#: Rules every text must meet; a text that fails one is rejected whatever the others say.
BASE_RULES = (
    Rule("enough_words", "n_words", 50, float("inf")),
    Rule("few_repeated_words", "100 * n_repeat_words - 50 * n_words", float("-inf"), 0),
)

#: Further rules on shares of words and lines.
RULES = (
    Rule("word_length", "word_chars / n_words", 2, 16),
    Rule("symbols", "n_symbols / n_words", 0, 0.1),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0, 0.5),
    Rule("stop_words", "n_stop_words / n_words", 0.02, 1),
)

_SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\x0c\r"


def _removed(text: str, characters: str) -> F.Column:
    return F.translate(text, characters, "")


def text_counts(documents: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """doc_id with the counts that rules are made of: n_words, word_chars, n_symbols, n_lines (with a
    word), n_dup_lines, n_repeat_words and n_stop_words."""
    text = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = text.select(
        "doc_id",
        F.length(_removed("text", _SPACE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_removed("text", _SYMBOLS))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda x: _removed(x, _SPACE) != "").alias("lines"),
        F.filter(F.split("text", "[ \\t-\\r]+"), lambda x: x != "").alias("words"))
    # Windows of three words, sorted by hash so that equal ones are neighbours.
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda x, i: F.struct(
        F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")))
    listed = words.select(
        "doc_id", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda x: F.lower(x).isin(*stop_words))).cast("long").alias("n_stop_words"),
        F.sort_array(windows).alias("windows"))
    repeated = F.expr(
        "filter(windows, (x, k) -> x.h <=> get(windows, k - 1).h or x.h <=> get(windows, k + 1).h)")
    placed = listed.withColumn("at", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("windows")
    covered = F.expr("aggregate(transform(at, (p, k) -> least(3, coalesce(get(at, k + 1) - p, 3))), 0L, (a, b) -> a + b)")
    return placed.withColumn("n_repeat_words", covered).drop("at")


def _passes(rules) -> F.Column:
    """True if all ``rules`` hold; a measure that cannot be taken (no words) fails."""
    passed = F.lit(True)
    for rule in rules:
        measure = F.expr(f"try_divide({rule.measure.replace(' / ', ', ')})" if " / " in rule.measure else rule.measure)
        passed = passed & F.coalesce(measure.between(rule.low, rule.high), F.lit(False))
    return passed


def judge_quality(documents: DataFrame, rules=RULES, base_rules=BASE_RULES) -> DataFrame:
    """Per document: doc_id, its counts, base_failed (a base rule does not hold) and kept (all hold)."""
    return (text_counts(documents).withColumn("base_failed", ~_passes(base_rules))
            .withColumn("kept", ~F.col("base_failed") & _passes(rules))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "n_lines", "n_stop_words"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
