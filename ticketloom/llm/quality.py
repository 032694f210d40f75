"""Line- and document-level quality filters, using only built-in Spark functions and no shuffle.

Each line is checked against navigation, punctuation and boilerplate rules, and failing lines are
removed. A document is then rejected if too much of its text was removed, or if the original was
too short or too repetitive.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.texts import (
    WORD_PATTERN,
    let,
    unique_column_name,
    sanitized_text,
    with_text,
    split_words,
)

# Menu and button labels. These match only when they make up the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "log out",
    "main menu",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)

# Banner, footer and filler phrases in English, French, German and Spanish. These match anywhere in a short line.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "subscribe to our newsletter",
    "use cookies",
    "use of cookies",
    "uses cookies",
    "tous droits réservés",
    "utilise des cookies",
    "alle rechte vorbehalten",
    "verwendet cookies",
    "todos los derechos reservados",
    "utiliza cookies",
)

# Legal page titles in the same languages. Prose may mention them, so they must make up a large part of the line.
LEGAL_TITLES = (
    "cookie policy",
    "privacy policy",
    "terms of service",
    "terms of use",
    "conditions d'utilisation",
    "politique de confidentialité",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "política de privacidad",
    "términos de uso",
)

LINE_RULES = ("navigation", "symbols", "boilerplate", "unpunctuated")

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>!?{}~^=]"
_MENU_SEPARATOR = r" [|>»›·•] "
_SENTENCE_END = r"""[.!?…:]["'”’»)\]]*(?:\s|$)|[。！？؟।]"""


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. Ratios are integer percentages, so boundary comparisons are exact."""

    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    menu_item_chars: int = 30
    max_noise_percent: int = 15
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    boilerplate_chars: int = 300
    legal_titles: Sequence[str] = LEGAL_TITLES
    max_title_percent: int = 33
    needs_sentence_end: bool = True

    min_words: int = 10
    repeat_width: int = 5
    max_repeated_percent: int = 20
    max_lost_percent: int = 50


def _phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a case-insensitive regex matching any of the literal phrases. An empty sequence matches nothing."""
    return "(?iu:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"


def _is_boilerplate(line: Column, rules: QualityRules) -> Column:
    def matches_boilerplate(lowered: Column) -> Column:
        def matched_chars(phrases: Sequence[str]) -> Column:
            lengths = (
                F.when(lowered.contains(phrase.lower()), len(phrase)).otherwise(0)
                for phrase in phrases
            )
            return sum(lengths, F.lit(0))

        exceeds_title_limit = (
            matched_chars(rules.legal_titles) * 100
            > F.length(lowered) * rules.max_title_percent
        )
        return (matched_chars(rules.boilerplate_phrases) > 0) | exceeds_title_limit

    return (F.length(line) <= rules.boilerplate_chars) & let(
        F.lower(line), matches_boilerplate
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule in LINE_RULES that the line fails, or null. Lines without words always pass."""
    num_chars = F.length(line).cast("long")

    def is_menu(num_separators: Column) -> Column:
        return (num_separators >= 2) & (
            num_chars <= (num_separators + 1) * rules.menu_item_chars
        )

    def is_noisy(num_symbols: Column) -> Column:
        return (num_symbols >= 3) & (
            num_symbols * 100 > num_chars * rules.max_noise_percent
        )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern)).cast("long")

    is_label = line.rlike(
        rf"^\P{{L}}*+{_phrase_pattern(rules.navigation_labels)}\P{{L}}*+$"
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(is_label | let(count_matches(_MENU_SEPARATOR), is_menu), "navigation")
        .when(let(count_matches(_NOISE), is_noisy), "symbols")
        .when(_is_boilerplate(line, rules), "boilerplate")
        .when(
            F.lit(rules.needs_sentence_end) & ~line.rlike(_SENTENCE_END), "unpunctuated"
        )
    )


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _size(array: Column) -> Column:
    return F.size(array).cast("long")


def _count_duplicates(array: Column) -> Column:
    """Count the elements that duplicate an earlier element."""
    return _size(array) - _size(F.array_distinct(array))


def _line_metrics(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"),
            _first_failed_rule(line, rules).alias("rule"),
            F.length(line).alias("chars"),
        )

    def summarize_lines(lines: Column) -> Column:
        def get_violations(rule: str) -> Column:
            return F.filter(lines["rule"], lambda failed_rule: failed_rule == rule)

        return F.struct(
            let(
                F.filter(lines["line"], lambda line: line.rlike(WORD_PATTERN)),
                _count_duplicates,
            ).alias("n_dup_lines"),
            *(
                _size(get_violations(rule)).alias(f"n_{rule}_lines")
                for rule in LINE_RULES
            ),
            _total(lines["chars"]).alias("line_chars"),
            _total(
                F.filter(lines, lambda line: line["rule"].isNotNull())["chars"]
            ).alias("lost_chars"),
            F.array_join(
                F.filter(lines, lambda line: line["rule"].isNull())["line"], "\n"
            ).alias("text"),
        )

    return let(F.transform(F.split(text, "\n"), classify_line), summarize_lines)


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams of length ``width``. Sorting makes duplicates adjacent."""

    def build_ngram(word: Column, start: Column) -> Column:
        return F.concat_ws(
            " ", word, *(F.get(words, start + offset) for offset in range(1, width))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (ngram["window"] == prev_ngram) | (ngram["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        return _total(
            F.transform(
                starts,
                lambda start, i: F.least(F.lit(width), start - F.get(starts, i - 1)),
            )
        )

    def count_repeated(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        return F.when(_count_duplicates(ngrams) == 0, 0).otherwise(
            let(let(F.sort_array(indexed), find_duplicate_starts), count_covered)
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return let(F.transform(first_words, build_ngram), count_repeated)


def _quality_metrics(rules: QualityRules) -> Column:
    """Return a generator expression that emits one metrics struct per row.

    Filters on its output are not pushed below the generator, so the struct is computed only once.
    """

    def compute_word_metrics(words: Column) -> Column:
        return F.struct(
            _size(words).alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count_repeated_words(words, rules.repeat_width).alias("n_repeat_words"),
        )

    def compute_metrics(text: Column) -> Column:
        return F.struct(
            let(split_words(text), compute_word_metrics).alias("words"),
            F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
            _line_metrics(text, rules).alias("lines"),
        )

    return F.explode_outer(F.transform(F.array(sanitized_text()), compute_metrics))


def _rejection_reason(metrics: Column, rules: QualityRules) -> Column:
    words, lines = metrics["words"], metrics["lines"]
    return (
        F.when(words["n_words"] < rules.min_words, "too_short")
        .when(
            words["n_repeat_words"] * 100
            > words["n_words"] * rules.max_repeated_percent,
            "repetitive",
        )
        .when(
            lines["lost_chars"] * 100 > lines["line_chars"] * rules.max_lost_percent,
            "lost_too_much",
        )
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's quality metrics, its ``text`` without failing lines, and a ``rejection`` reason or null.

    The reason is the first of too_short, repetitive or lost_too_much that applies; a document exactly
    at a threshold passes. All metrics describe the original text. Null text is treated as empty and
    rejected as too short. Rows are evaluated independently, so ids may be null or duplicated, and
    empty input gives empty output. A text of n words takes O(n log n) time.
    """
    metrics_df = docs.select("doc_id", _quality_metrics(rules).alias("report"))
    rejection = _rejection_reason(F.col("report"), rules).alias("rejection")
    return metrics_df.select(
        "doc_id", "report.words.*", "report.n_symbols", "report.lines.*", rejection
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns and the cleaned text."""
    metrics_col = unique_column_name(docs, "report")
    accepted_df = docs.withColumn(metrics_col, _quality_metrics(rules)).filter(
        _rejection_reason(F.col(metrics_col), rules).isNull()
    )
    return with_text(accepted_df, F.col(metrics_col)["lines"]["text"]).drop(metrics_col)
