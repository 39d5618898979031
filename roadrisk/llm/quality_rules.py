"""Quality rules: a table of thresholds compiled into one projection.

Everything is a built-in expression on the text of one row, so documents are
neither shuffled nor sent to Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
# Frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in is that for it with as on by at are this was be or an",
    "de": "der die das und ist von den mit zu auf für nicht ein eine des dem im",
    "fr": "le la les et des un une du en que qui dans pour sur au par est",
    "es": "el los las y del se por con no su es una",
}


@dataclass(frozen=True)
class Rule:
    """Reject a text when ``measure`` lies outside [``least``, ``most``] (None: no limit).

    With ``langs``, the rule only judges texts labelled with one of these languages.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    langs: tuple[str, ...] = ()


#: Per word: characters, symbols, exclamation marks, capitals and stop words; per line: repeated lines.
RULES = (
    Rule("word_length", 2.0, 14.0),
    Rule("symbol_ratio", most=0.1),
    Rule("shout_ratio", most=0.3),
    Rule("capital_ratio", most=0.5),
    Rule("stop_word_ratio", most=0.8),
    # Prose has 7 % at least; lists of keywords and names have none.
    Rule("stop_word_ratio", 0.02, langs=tuple(STOP_WORDS)),
    Rule("dup_line_ratio", most=0.5),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _windows(words: Column) -> Column:
    """A hash of every 3-word window, in order; null for up to 3 words, where none can repeat."""
    found = F.transform(
        F.sequence(F.lit(1), F.size(words) - 2),
        lambda i: F.xxhash64(F.element_at(words, i), F.element_at(words, i + 1), F.element_at(words, i + 2)),
    )
    return F.when(F.size(words) > 3, found)


def _repeated_words(windows: Column) -> Column:
    """Words inside a window that occurs twice or more.  Only texts that have one are sorted."""

    def positions(s: Column) -> Column:
        same = F.filter(
            s,
            lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
        )
        return F.transform(same, lambda x: x["i"])

    def covered(p: Column) -> Column:
        return F.size(F.array_union(F.array_union(p, F.transform(p, lambda i: i + 1)), F.transform(p, lambda i: i + 2)))

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    found = _let(_let(F.sort_array(placed), positions), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(F.lit(0)).cast("long")


def _without(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with word, symbol, line and repetition counts and the ratios rules refer to.

    Words are runs of characters other than ASCII white space; a null text has
    none.  Ratios of a text without words are 0.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(body, "\n"), lambda x: F.ltrim(x, F.lit(BLANKS)) != "")
    # The characters that rules count are few: one pass picks them out, and each kind is counted there.
    marks = F.regexp_replace(body, rf"[^!{SYMBOLS}\p{{Lu}}]+", "")
    stops = [*dict.fromkeys(" ".join(STOP_WORDS.values()).split())]
    split = docs.withColumns({"__words": words, "__lines": lines, "__marks": marks})
    counted = split.withColumn("__windows", _windows(F.col("__words"))).withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.char_length(F.array_join("__words", "")).cast("long"),
            "n_symbols": _without(F.col("__marks"), SYMBOLS).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("__windows")),
            "__n_lines": F.size("__lines"),
            "__shouts": _without(F.col("__marks"), "!"),
            "__capitals": F.char_length(F.translate("__marks", "!" + SYMBOLS, "")),
            "__stops": F.size(F.filter("__words", lambda w: F.lower(w).isin(stops))),
        }
    )
    per_word = lambda c: F.when(F.col("n_words") > 0, F.col(c) / F.col("n_words")).otherwise(0.0)
    return counted.withColumns(
        {
            "word_length": per_word("word_chars"),
            "symbol_ratio": per_word("n_symbols"),
            "shout_ratio": per_word("__shouts"),
            "capital_ratio": F.when(F.col("word_chars") > 0, F.col("__capitals") / F.col("word_chars")).otherwise(0.0),
            "stop_word_ratio": per_word("__stops"),
            "dup_line_ratio": F.when(F.col("__n_lines") > 0, F.col("n_dup_lines") / F.col("__n_lines")).otherwise(0.0),
        }
    ).drop("__words", "__lines", "__marks", "__windows", "__n_lines", "__shouts", "__capitals", "__stops")


def verdict(rules: tuple[Rule, ...] = RULES, lang: str | None = None) -> Column:
    """One boolean expression: every rule holds.  ``lang`` names the column with
    the language; where it is unknown, rules for certain languages hold."""
    passed = F.lit(True)
    for rule in rules:
        holds = F.lit(True)
        if rule.least is not None:
            holds = holds & (F.col(rule.measure) >= rule.least)
        if rule.most is not None:
            holds = holds & (F.col(rule.measure) <= rule.most)
        if rule.langs:
            judged = F.coalesce(F.col(lang).isin(*rule.langs), F.lit(False)) if lang else F.lit(False)
            holds = holds | ~judged
        passed = passed & holds
    return passed


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, lang: str | None = None) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` (under 50 words, or over half of
    the words in repeated 3-word windows) and ``kept`` (no rule rejects it)."""
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measure(docs, text).withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & verdict(rules, lang))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts, ratios and the verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    return apply_rules(docs, lang="lang").drop("text", "lang")
