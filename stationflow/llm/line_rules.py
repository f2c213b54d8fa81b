"""Line-first quality rules, in DataFrame functions only.

Each line of a text is tested for symbol clutter, navigation and boilerplate;
failing lines are removed, and a document that loses too much of its text is
rejected. Very short documents and documents that mostly repeat themselves
are rejected before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import table

WINDOW = 8
LEAST_WORDS = 20
#: Most words of a document, in percent, that may lie in repeated windows.
MOST_REPEATED = 30
#: Largest share of a text's characters that failing lines may take.
MOST_LOST = 0.4

_BREAKS = r"[\x20\x09-\x0D]+"
_WORD_SIGN = r"[^\x20\x09-\x0D]"
_NO_SYMBOLS = r"[^#*$%&|<>]+"
_NO_CLUTTER = r"[^#*$%&<>{}\\^~=!]+"
_THREE_BARS = r"[|»•›][^|»•›]*[|»•›][^|»•›]*[|»•›]"
#: Phrases of short lines that belong to a site and not to its text.
BOILERPLATE = (r"(?i)\b(all rights reserved|cookie (policy|settings)|accept (all )?cookies|privacy policy|"
               r"terms of (use|service)|sign up|log ?in|subscribe (now|to)|click here|read more|share (this|on)|"
               r"follow us|back to top|skip to content|javascript is (disabled|required))\b")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _repeat_words(words: Column) -> Column:
    """Number of words inside windows of :data:`WINDOW` words that occur twice or more."""
    def spread(marked: Column) -> Column:
        twice = F.filter(marked, lambda w, i: (w["h"] == F.get(marked, i - 1)["h"]) | (w["h"] == F.get(marked, i + 1)["h"]))
        return _let(F.array_sort(F.transform(twice, lambda w: w["i"])), covered)

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        marked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(marked, spread))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(windows, count)).cast("long")


def _good_line(line: Column) -> Column:
    """A line passes unless it has more than one sign of clutter for every three
    words, three bars or more, or a site's phrases in under 120 characters."""
    clutter = _length_without(line, _NO_CLUTTER)
    return (~((clutter >= 3) & (3 * clutter > F.size(F.split(line, _BREAKS))))
            & ~line.rlike(_THREE_BARS) & ~((F.length(line) < 120) & line.rlike(BOILERPLATE)))


def apply_line_rules(docs: DataFrame, text_column: str = "text", most_lost: float = MOST_LOST,
                     result_column: str = "line rules") -> DataFrame:
    """``docs`` with a struct column ``result_column`` of counts, verdicts and the cleaned text.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` describe
    the whole text; ``base_failed`` and ``kept`` are the verdicts;
    ``clean_text`` has the passing lines. A null text counts as empty, is
    rejected and has a null ``clean_text``; blank lines always pass.
    """
    def counts(parts: Column) -> Column:
        text, words, lines = parts["text"], parts["words"], parts["lines"]
        filled = F.filter(lines, lambda x: x.rlike(_WORD_SIGN))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _length_without(text, _NO_SYMBOLS).cast("long").alias("n_symbols"),
            _let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            text.alias("text"), F.array_join(F.filter(lines, _good_line), "\n").alias("clean_text"))

    def verdicts(facts: Column) -> Column:
        base_failed = (facts["n_words"] < LEAST_WORDS) | (100 * facts["n_repeat_words"] > MOST_REPEATED * facts["n_words"])
        left = (F.when(facts["clean_text"] == facts["text"], facts["word_chars"])
                .otherwise(_length_without(facts["clean_text"], _BREAKS)))
        return F.struct(
            *(facts[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            base_failed.alias("base_failed"),
            (~base_failed & (left >= (1 - most_lost) * facts["word_chars"])).alias("kept"),
            F.when(F.col(text_column).isNotNull(), facts["clean_text"]).alias("clean_text"))

    text = F.coalesce(F.col(text_column), F.lit(""))
    parts = F.struct(text.alias("text"), F.array_remove(F.split(text, _BREAKS), "").alias("words"),
                     F.split(text, "\n").alias("lines"))
    # A generator computes its rows once, whatever later filters and projections use of them.
    return docs.select("*", F.explode(F.transform(F.transform(F.array(parts), counts), verdicts)).alias(result_column))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of the line rules for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return apply_line_rules(docs).select("doc_id", "line rules.*").drop("clean_text")
