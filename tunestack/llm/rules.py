"""Quality rules: a table of thresholds compiled into one projection.

Every measure and every rule is a Spark column expression, so documents are
judged where they are read: no user function, no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "a", "and", "are", "as", "by", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "dans", "des", "du", "est", "et", "la", "le", "les", "par", "pour", "que", "qui", "sur", "un", "une",
    "das", "dem", "den", "der", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "con", "del", "el", "los", "no", "para", "se", "su", "y",
]


class Rule(NamedTuple):
    """A document fails when ``measure`` lies outside ``low`` to ``high``."""

    measure: str
    low: float
    high: float


BASE_RULES = [Rule("n_words", 10, float("inf")), Rule("repeat_ratio", 0, 0.2)]
QUALITY_RULES = [
    Rule("mean_word_length", 2.5, 12),
    Rule("symbol_ratio", 0, 0.1),
    Rule("mark_ratio", 0, 1.0),
    Rule("stop_word_ratio", 0.03, 1),
    Rule("dup_line_ratio", 0, 0.5),
]


def repeated_words(words: str) -> Column:
    """How many words lie in windows of five words that the text holds twice or more."""
    return F.expr(f"""
        aggregate(transform({words}, (x, i) -> least({REPEAT_WORDS}, coalesce(get({words}, i + 1) - x, {REPEAT_WORDS}))), 0L, (n, x) -> n + x)""")


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(doc, m): each input row as the struct ``doc`` and its measures as the struct ``m``."""
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    split = rows.select("doc", text.alias("text"), F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"))
    # Sorted window hashes put equal windows side by side, so long texts cost no more than a sort.
    places = ", ".join(f"get(words, i + {k})" for k in range(REPEAT_WORDS))
    windows = F.expr(f"""
        if(size(words) < {REPEAT_WORDS}, array(), sort_array(transform(sequence(0, size(words) - {REPEAT_WORDS}),
            i -> struct(xxhash64({places}) as w, i as i))))""")
    again = F.expr("""
        sort_array(transform(filter(windows, (x, i) -> x.w = get(windows, i + 1).w or x.w = get(windows, i - 1).w), x -> x.i))""")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = split.withColumn("windows", windows).select("doc", "text", "words", again.alias("again"), lines.alias("lines"))
    symbols = F.length("text") - F.length(F.translate("text", SYMBOLS, ""))
    counted = split.select(
        "doc", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"), symbols.cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"), F.size("lines").alias("n_lines"),
        repeated_words("again").alias("n_repeat_words"),
        F.length(F.regexp_replace("text", r"[\p{L}\p{N}\s.,;'\"()-]+", "")).alias("n_marks"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"))
    per_word = F.greatest("n_words", F.lit(1))
    return counted.select("doc", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("word_chars") / per_word).alias("mean_word_length"), (F.col("n_symbols") / per_word).alias("symbol_ratio"),
        (F.col("n_marks") / per_word).alias("mark_ratio"), ((F.col("n_stop_words") + 1) / (per_word + 1)).alias("stop_word_ratio"),
        (F.col("n_repeat_words") / per_word).alias("repeat_ratio"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_ratio")).alias("m"))


def failed_rules(rules: list[Rule], measures: str = "m") -> Column:
    """Names of the measures that break their rule."""
    value = {r: F.col(f"{measures}.{r.measure}") for r in rules}
    return F.array_compact(F.array(*[F.when(~value[r].between(r.low, r.high), F.lit(r.measure)) for r in rules]))


def judge(docs: DataFrame, text_col: str = "text", base: list[Rule] = BASE_RULES, rules: list[Rule] = QUALITY_RULES) -> DataFrame:
    """Measure every document and apply two rule tables.

    Returns ``doc`` (the input row), ``m`` (measures), ``base_failed``, ``failed``
    (names of all broken rules) and ``kept``.  Words are separated by ASCII white
    space; NULL, empty and blank texts have none and fail for their length.
    """
    out = text_measures(docs, text_col).select("doc", "m", failed_rules(base).alias("b"), failed_rules(rules).alias("q"))
    return out.select("doc", "m", (F.size("b") > 0).alias("base_failed"), F.concat("b", "q").alias("failed"),
                      (F.size("b") + F.size("q") == 0).alias("kept"))
