"""Quality rules for documents as one projection of built-in Spark functions.

A table of thresholds over ratios (:data:`RULES`) decides which documents
are prose worth training on.  Repetition is measured with the words of one
row only, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import read_documents

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on are as with be this by at from or have an they which you were not "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec "
    "el que y los se del las por con no una su para es al lo como más o pero sus"
).split()


class Rule(NamedTuple):
    """A document passes if ``numerator / denominator`` lies between the two bounds, themselves included."""

    name: str
    numerator: str
    denominator: str
    least: float
    most: float


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.06, 1.0),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", 0.0, 0.3),
)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once; an expression repeated inside a lambda would run for each element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _window_hashes(words: Column) -> Column:
    """A hash of every window of eight words, joined from those of one, two and four."""

    def joined(hashes: Column, span: int) -> Column:
        return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + F.lit(span)))))

    hashes, span = F.transform(words, lambda w: F.xxhash64(w)), 1
    while span < WINDOW:
        hashes, span = joined(hashes, span), 2 * span
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - F.lit(WINDOW - 1), F.lit(0)))


def _covered(windows: Column) -> Column:
    """Words inside the windows that occur more than once.

    Windows sorted by hash stand next to their equals.  The starts of the
    repeated ones, sorted again, cover eight words each, less where the next
    one begins sooner.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _let(
        placed,
        lambda p: F.filter(p, lambda x, k: (x["h"] == F.get(p, k + 1)["h"]) | (x["h"] == F.get(p, k - 1)["h"])),
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    return _let(
        starts,
        lambda s: F.aggregate(
            F.transform(s, lambda a, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - a, F.lit(WINDOW)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that the same text has at least twice; most texts have none and are not sorted."""
    none = F.lit(0).cast("long")
    return _let(_window_hashes(words), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), none).otherwise(_covered(w)))


def measure(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_stop_words, n_lines)`` for every row.

    A NULL text counts as empty: all figures are 0.  Lines without a word
    are no lines here.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(
        F.col(id_col).alias("id"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    words, lines = F.col("words"), F.col("lines")
    return base.select(
        F.col("id").alias(id_col),
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(lines).cast("long").alias("n_lines"),
    )


def compile_rules(rules: Sequence[Rule]) -> Column:
    """One condition that holds where every rule does; a ratio over 0 is out of bounds."""
    passed = F.lit(True)
    for rule in rules:
        n, d = F.col(rule.numerator), F.col(rule.denominator)
        passed = passed & (d > 0) & (n >= F.lit(rule.least) * d) & (n <= F.lit(rule.most) * d)
    return passed


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The figures of :func:`measure` with ``base_failed`` and ``kept`` for every row.

    ``base_failed``: fewer than 20 words, or more than 30 % of the words in
    repeated windows.  ``kept``: not that, and all rules hold.  NULL and
    empty texts fail.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        measure(docs, text_col, id_col)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & compile_rules(rules))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return apply_rules(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stop_words", "n_lines"
    )
