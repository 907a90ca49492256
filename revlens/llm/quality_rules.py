"""Rule-based text quality: a threshold table compiled into one Spark projection.

Every metric is a built-in SQL expression over the whole text, so the rules run
inside the scan's own stage, without user functions and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "with", "as", "on", "be", "at", "by", "this", "was", "are",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "pour", "dans", "en", "au",
    "der", "die", "das", "und", "ein", "eine", "ist", "nicht", "zu", "den", "mit", "von", "auf", "dem",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "no", "su", "al",
)


@dataclass(frozen=True)
class Rule:
    """Bounds of one metric; ``None`` leaves that side open."""

    metric: str
    least: float | None = None
    most: float | None = None


# A text passes a table when each metric lies within its bounds.
BASE_RULES = (
    Rule("n_words", least=50),
    Rule("repeat_share", most=0.5),
)
RULES = (
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbol_ratio", most=0.1),
    Rule("shout_ratio", most=0.3),
    Rule("stop_word_ratio", least=0.01),
    Rule("dup_line_share", most=0.5),
)


def _within(rule: Rule) -> Column:
    value = F.col(rule.metric)
    checks = [value >= rule.least] if rule.least is not None else []
    checks += [value <= rule.most] if rule.most is not None else []
    return F.coalesce(checks[0] if len(checks) == 1 else checks[0] & checks[1], F.lit(False))


def passes(rules: tuple[Rule, ...]) -> Column:
    """The rule table as one condition over the metric columns; a missing metric fails."""
    verdict = F.lit(True)
    for rule in rules:
        verdict = verdict & _within(rule)
    return verdict


def _repeated_places(windows: Column) -> Column:
    """Places, in order, of the windows whose hash another window shares; the input is sorted by hash."""
    same = lambda w, k: F.coalesce(w.h == F.get(windows, k).h, F.lit(False))
    return F.sort_array(F.transform(F.filter(windows, lambda w, k: same(w, k - 1) | same(w, k + 1)), lambda w: w.i))


def measure(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Metrics and verdicts of every text, one row per input row.

    Words are runs of anything but ASCII white space.  A null text counts as
    empty: no words, so it fails.  Of the input only the key is kept, so no
    other column can clash with a metric.  ``row`` holds the input row.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    count = lambda chars: F.length("body") - F.length(F.translate("body", chars, ""))
    split = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), body.alias("body")).select(
        "row", "key", "body", F.filter(F.split("body", "[ \\t-\\r]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("body", "\n"), lambda line: F.translate(line, BLANKS, "") != "").alias("lines"))
    counted = split.select(
        "row", "key", F.size("words").cast("long").alias("n_words"),
        (F.length("body") - count(BLANKS)).cast("long").alias("word_chars"),
        count(SYMBOLS).cast("long").alias("n_symbols"),
        count("!").alias("n_shouts"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        # Each three-word window as its hash and place; sorting puts equal windows side by side.
        F.when(F.size("words") >= 3, F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"),
                               i.alias("i"))))).alias("windows"))
    placed = counted.select("*", _repeated_places(F.col("windows")).alias("places"))
    # A repeated window covers three words, less those that the next one covers too.
    covered = F.aggregate(F.transform("places", lambda p, k: F.least(
        F.coalesce(F.get("places", k + 1) - p, F.lit(3)), F.lit(3))), F.lit(0), lambda total, n: total + n)
    per_word = lambda n: F.col(n) / F.nullif(F.col("n_words"), F.lit(0))
    return (placed.select("*", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
            .select("*", per_word("n_repeat_words").alias("repeat_share"), per_word("word_chars").alias("mean_word_chars"),
                    per_word("n_symbols").alias("symbol_ratio"), per_word("n_shouts").alias("shout_ratio"),
                    per_word("n_stop_words").alias("stop_word_ratio"),
                    (F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))).alias("dup_line_share"))
            .withColumn("base_failed", ~passes(BASE_RULES))
            .withColumn("kept", ~F.col("base_failed") & passes(RULES))
            .drop("windows", "places"))


def keep_good(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The input rows, unchanged, whose text passes both rule tables."""
    rated = measure(docs, key=key, text=text)
    # A filter would be pushed below the metrics and repeat their expressions; a generator is not.
    return rated.select(F.inline(F.when(F.col("kept"), F.array("row"))))
