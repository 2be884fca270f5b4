"""Quality rules for documents, compiled from a threshold table into Spark columns.

Every measure is a built-in column expression over the whole text, so the rules run
inside the JVM next to the scan and shuffle nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Frequent function words of English, Spanish, French and German.
STOP_WORDS = (
    "the be to of and that have with in is for on as at by this it from are was or an not "
    "el la los las de que y en un una por con para del se al es su lo como más no pero sus "
    "le les des du et un une est pour qui dans par sur pas au avec ce il son ne se "
    "der die das und in zu den von mit sich des auf für ist im dem nicht ein eine als auch es an"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes if ``least <= measure <= most``; a bound of None is open."""

    measure: str
    least: float | None = None
    most: float | None = None


# Word length, symbols and stop words by the bounds commonly used for web text.
RULES = (
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbols_per_word", most=0.25),
    Rule("stop_word_share", least=0.02),
    Rule("dup_line_share", most=0.5),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _without(text: Column, characters: str) -> Column:
    """``text`` with every one of ``characters`` removed."""
    return F.translate(text, characters, "")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules refer to; all are 0 for a null or empty text.

    ``n_words`` white-space separated words, ``word_chars`` their characters,
    ``n_symbols``, ``n_lines`` with a word, ``n_dup_lines`` equal to an earlier one,
    ``n_repeat_words`` in three-word windows that occur more than once.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: _without(x, WHITE_SPACE) != "")
    split = docs.withColumns({
        "words": F.array_remove(F.split(body, "[ \\t\\n\\x0B\\f\\r]+"), ""),
        "lines": lines,
        "word_chars": F.char_length(_without(body, WHITE_SPACE)).cast("long"),
        "n_symbols": (F.char_length(body) - F.char_length(_without(body, SYMBOLS))).cast("long"),
    })
    # Each level names an array that the next one refers to more than once.  Windows are
    # sorted by hash and place: equal windows then stand side by side.
    words = F.col("words")
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda first, i: F.struct(
        F.xxhash64(first, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    windowed = split.withColumn("windows", F.sort_array(windows))
    window = F.col("windows")
    repeated = F.filter(window, lambda w, i: F.coalesce(w["hash"] == F.get(window, i - 1)["hash"], F.lit(False))
                        | F.coalesce(w["hash"] == F.get(window, i + 1)["hash"], F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))
    n_words, n_lines = F.size("words").cast("long"), F.size("lines").cast("long")
    stops = F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))
    counted = windowed.withColumns({
        "n_words": n_words, "n_lines": n_lines, "n_stop_words": F.size(stops).cast("long"),
        "n_dup_lines": n_lines - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(covered).cast("long"),
    }).drop("words", "lines", "windows")
    per = {"mean_word_chars": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
           "stop_word_share": ("n_stop_words", "n_words"), "dup_line_share": ("n_dup_lines", "n_lines")}
    return counted.withColumns({name: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
                                for name, (part, whole) in per.items()})


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one condition over measured columns."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict &= F.col(rule.measure) >= rule.least
        if rule.most is not None:
            verdict &= F.col(rule.measure) <= rule.most
    return verdict


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words in repeated three-word windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row.

    ``kept`` asks for the base rule and every rule of the table.  Null and empty texts
    have no words and fail.  Other columns are ignored.
    """
    return measure(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & passes(rules)).alias("kept"))


def keep_passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes, with all their columns and no others.

    The numbers of rows judged and kept are observed as metrics under ``quality_rules``.
    Observing also keeps the filter above the measures: pushed below them it would
    repeat each measure for every rule that refers to it.
    """
    whole = docs.select(F.struct("*").alias("row"), "text")
    judged = measure(whole).select("row", (~base_failed() & passes(rules)).alias("kept"))
    return (judged.observe("quality_rules", F.count("*").alias("judged"), F.count_if("kept").alias("kept"))
            .where("kept").select("row.*"))
