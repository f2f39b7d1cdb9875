"""Rule-based quality filter: a threshold table compiled into one projection.

Every rule names a measure of the text and the range it must lie in. The
measures are Spark expressions, so filtering runs inside the scan's stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.llm.common import SPACES, let

WINDOW = 8

# Frequent function words of English, French, German and Spanish, counted in lower case.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as", "be", "on",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "du", "que", "dans", "pour", "pas",
    "der", "die", "das", "und", "ist", "den", "von", "zu", "mit", "nicht", "ein", "eine", "im",
    "el", "los", "las", "y", "se", "del", "por", "con", "para", "una", "no", "al", "lo", "su",
)


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low`` <= ``measure`` <= ``high``; None is no bound."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Rules whose failure is final.
BASE_RULES = (
    Rule("n_words", low=20),
    Rule("repeat_word_ratio", high=0.30),
)

#: The further rules of the default filter.
RULES = (
    Rule("mean_word_length", low=2, high=14),
    Rule("symbol_ratio", high=0.10),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.50),
)


def _repeated_words(found: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more.

    Windows are hashed and sorted with their places; equal neighbours are the
    repeated ones. Each then adds the words that the one before it in the
    text does not cover.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size(found) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(found, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = F.filter(s, lambda x, k: (
                F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        return F.aggregate(
            let(placed, repeats),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda seen, i: F.struct(
                i.alias("last"),
                (seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n")),
            lambda seen: seen["n"])

    none = F.lit(0).cast("long")
    return F.when(F.size(found) <= WINDOW, none).otherwise(let(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h))))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that rules compare, and the ratios made of them.

    A NULL text counts like an empty one: every count is 0, ratios are 0. The share of stop words is NULL,
    and so breaks no rule, where it is low and most letters are not Latin: the list has no words of such a text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).alias("n_stop_words"),
        )

    def line_counts(x: Column) -> Column:
        return F.struct(F.size(x).alias("n_lines"),
                        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    named = docs.withColumns({
        "_words": let(found, counts), "_lines": let(lines, line_counts),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
    })
    named = named.withColumns({
        c: F.col(f"_words.{c}") for c in ("n_words", "word_chars", "n_repeat_words")
    } | {"n_dup_lines": F.col("_lines.n_dup_lines")})
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    stop_words = F.col("_words.n_stop_words") / per_word

    def letters(kind: str) -> Column:
        return F.length(F.regexp_replace(text, rf"[^\p{{{kind}}}]+", ""))

    listed = (stop_words >= 0.1) | (2 * letters("IsLatin") >= letters("L"))
    return named.withColumns({
        "repeat_word_ratio": F.col("n_repeat_words") / per_word,
        "mean_word_length": F.col("word_chars") / per_word,
        "symbol_ratio": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "stop_word_ratio": F.when(listed, stop_words),
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("_lines.n_lines"), F.lit(1)),
    }).drop("_words", "_lines")


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules' measures that are out of range, as an array."""
    def broken(rule: Rule) -> Column:
        value, out = F.col(rule.measure), F.lit(False)
        if rule.low is not None:
            out = out | (value < rule.low)
        if rule.high is not None:
            out = out | (value > rule.high)
        return F.when(out, F.lit(rule.measure))

    return F.array_compact(F.array(*[broken(r) for r in rules]).cast("array<string>"))


def apply_rules(docs: DataFrame, text_col: str = "text", base: tuple[Rule, ...] = BASE_RULES,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every text and judge it by the two threshold tables.

    Adds the measures, ``base_failed``, ``failed`` (names of all measures out
    of range) and ``kept``. No row is dropped. NULL, empty and blank texts
    have no words and fail the base rules.
    """
    judged = with_measures(docs, text_col)
    judged = judged.withColumns({"_base": failed_rules(base), "_more": failed_rules(rules)})
    return judged.withColumns({
        "base_failed": F.size("_base") > 0,
        "failed": F.concat("_base", "_more"),
        "kept": (F.size("_base") == 0) & (F.size("_more") == 0),
    }).drop("_base", "_more")
