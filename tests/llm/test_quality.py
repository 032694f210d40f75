"""Tests for line filters, document quality metrics and rejection reasons."""

import random
import re
from collections import Counter
from itertools import dropwhile

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    random_sentence,
    words,
)
from ticketloom.llm.quality import QualityRules, assess_quality, filter_by_quality
from ticketloom.llm.queries import document_quality
from ticketloom.llm.texts import read_table

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_metrics(doc_id, text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [
        tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)
    ]
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def line_fails_rules(line, rules=QualityRules()):
    def lstrip_non_alpha(chars):
        return "".join(dropwhile(lambda char: not char.isalpha(), chars))

    lowered = line.lower()
    n_separators, n_symbols = len(re.findall(" [|>»›·•] ", line)), sum(
        char in "#*$%&|<>!?{}~^=" for char in line
    )
    title_chars = sum(len(title) for title in rules.legal_titles if title in lowered)
    has_boilerplate = any(
        phrase in lowered for phrase in rules.boilerplate_phrases
    ) or 100 * title_chars > 33 * len(line)
    ends_sentence = any(
        word.rstrip("\"'”’»)]").endswith(tuple(".!?…:")) for word in words(line)
    )
    return bool(words(line)) and (
        lstrip_non_alpha(lstrip_non_alpha(lowered)[::-1])[::-1]
        in rules.navigation_labels
        or (n_separators >= 2 and len(line) <= 30 * (n_separators + 1))
        or (n_symbols >= 3 and 100 * n_symbols > 15 * len(line))
        or (len(line) <= 300 and has_boilerplate)
        or not (ends_sentence or set(line) & set("。！？؟।"))
    )


def reference_quality_result(doc_id, text):
    """Return the document ID, whether the document passes the quality filter, and its cleaned text."""
    lines, (_, n_words, *_, n_repeated) = (text or "").split("\n"), reference_metrics(
        doc_id, text
    )
    valid_lines = [line for line in lines if not line_fails_rules(line)]
    passes_filter = (
        n_words >= 10
        and 5 * n_repeated <= n_words
        and 2 * len("".join(valid_lines)) >= len("".join(lines))
    )
    return doc_id, passes_filter, "\n".join(valid_lines)


def test_filter_decisions_and_cleaned_text_match_reference(spark, sample_rows):
    rng = random.Random(2)
    parts = [
        "Home",
        "Sign in",
        " | ",
        " » ",
        "!!",
        "$",
        ".",
        '."',
        " ",
        "\n",
        "\n",
        "Terms of Use",
        "LOREM ipsum",
    ]
    random_texts = [
        "".join(rng.choice([*parts, random_sentence((row, i), 9)]) for i in range(40))
        for row in range(300)
    ]
    rows = [*sample_rows, *make_edge_case_rows(), *enumerate(random_texts, 10_000)]
    result = assess_quality(documents(spark, rows)).selectExpr(
        "doc_id", "rejection is null", "text"
    )
    assert_rows_equal(result, [reference_quality_result(*row) for row in rows])


def test_removes_legal_footers_but_keeps_mentions_in_prose(spark):
    mentions = [
        "The court found that the privacy policy was misleading.",
        random_sentence(1, 60),
    ]
    footers = [
        "Read our Privacy Policy and Terms of Use.",
        "© TOUS DROITS RÉSERVÉS.",
        "Zur Datenschutzerklärung.",
    ]
    result = assess_quality(documents(spark, [(1, "\n".join(mentions + footers))]))
    assert_rows_equal(
        result.select("text", "n_boilerplate_lines"), [("\n".join(mentions), 3)]
    )


def test_metrics_match_reference(spark):
    rows = make_edge_case_rows() + [
        (i, random_sentence(i, 20 * i, vocabulary=3)) for i in range(12)
    ]
    rows.append((99, "Again and again.\n" * 30_000))
    assert_rows_equal(
        assess_quality(documents(spark, rows)).select(METRIC_COLUMNS),
        [reference_metrics(*row) for row in rows],
    )


def test_each_rule_removes_only_matching_lines(spark):
    valid = [
        random_sentence(1, 40),
        "",
        "Un.",
        'He said: "Is it 5% or 6%?"',
        "The menu was long.",
    ]
    valid += ["汉字没有空格。", "Done. 10.0.0.1"]
    navigation, symbols = ["Home | News | Sport | Contact", "» Read more..."], [
        "BUY!! NOW!! CHEAP!!",
        "a### b$$$.",
    ]
    other_invalid = [
        "We use cookies to improve this site.",
        "cheap flights hotels deals",
    ]
    docs = documents(
        spark,
        [
            (
                1,
                "\n".join(
                    [*navigation, *valid[:3], *symbols, *valid[3:], *other_invalid]
                ),
            )
        ],
    )
    result = assess_quality(docs).select(
        "text",
        "n_navigation_lines",
        "n_symbols_lines",
        "n_boilerplate_lines",
        "n_unpunctuated_lines",
        "rejection",
    )
    assert_rows_equal(result, [("\n".join(valid), 2, 2, 1, 1, None)])

    lenient_rules = QualityRules(
        navigation_labels=(), boilerplate_phrases=(), needs_sentence_end=False
    )
    assert assess_quality(docs, lenient_rules).first().text == "\n".join(
        [navigation[1], *valid, *other_invalid]
    )


def test_document_exactly_at_threshold_passes(spark):
    body = random_sentence(1, 12)
    phrase = "one two three four five"
    rows = [
        (1, random_sentence(1, 9)),
        (2, random_sentence(1, 10)),
        (3, f"{phrase} {phrase} {random_sentence(1, 40)}"),
        (4, f"{phrase} {phrase} {random_sentence(1, 39)}"),
        (5, body + "\n" + "x" * len(body)),
        (6, body + "\n" + "x" * (len(body) + 1)),
        (7, None),
    ]
    reasons = [
        "too_short",
        None,
        None,
        "repetitive",
        None,
        "lost_too_much",
        "too_short",
    ]
    assert_rows_equal(
        assess_quality(documents(spark, rows)).select("doc_id", "rejection"),
        list(enumerate(reasons, 1)),
    )


def test_filter_preserves_columns_and_cleans_text(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (1, random_sentence(1, 30) + "\nSign in")]
    )
    filtered_df = filter_by_quality(docs)
    assert_columns_preserved(filtered_df, docs)
    expected = (
        assess_quality(docs)
        .filter("rejection is null")
        .select("doc_id", "text")
        .collect()
    )
    assert (1, random_sentence(1, 30)) in expected
    assert_rows_equal(filtered_df.select("doc_id", "text"), expected)
    assert filter_by_quality(documents(spark, [])).isEmpty()


def test_query_matches_reference_without_python_udfs_or_shuffle(
    spark, sample, sample_rows
):
    result = document_quality(spark, sample)
    metrics = [reference_metrics(*row) for row in sample_rows]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in metrics]
    assert_rows_equal(result.select(*METRIC_COLUMNS, "base_failed"), expected)
    assert result.dtypes[:6] == [(name, "bigint") for name in METRIC_COLUMNS]
    assert result.dtypes[6:8] == [("base_failed", "boolean"), ("kept", "boolean")]
    assert not any(
        node in get_executed_plan(result) for node in ("Exchange", "Python", "Arrow")
    )


def test_filter_decisions_agree_with_labels(spark, larger_sample):
    labelled_df = document_quality(spark, larger_sample).join(
        read_table(spark, larger_sample, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.filter("not base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.05
