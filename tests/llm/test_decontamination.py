"""Tests for detecting and removing benchmark contamination."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_sentence,
)
from ticketloom.llm.decontamination import (
    min_substring_distance,
    drop_contaminated,
    find_contamination,
)
from ticketloom.llm.queries import benchmark_contamination
from ticketloom.llm.texts import read_table


def reference_substring_distance(pattern, text):
    """Return the minimum edit distance to any substring and its earliest end offset, using dynamic programming."""
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_symbol in enumerate(text, 1):
        previous, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_symbol != text_symbol),
                    previous[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def terms(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 4), max_size=120),
)
def test_myers_distance_matches_reference(pattern, text):
    assert min_substring_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    ("error_percent", "block_bytes"), [(0, 10_000), (20, 10_000), (35, 200)]
)
def test_finds_all_matches_within_max_edit_distance(
    spark, no_broadcasts, error_percent, block_bytes
):
    rng = random.Random(1)
    items = [
        (i, random_sentence(("item", i), rng.randrange(4, 22), vocabulary=4))
        for i in range(12)
    ]
    rows = [
        (i, random_sentence(i, rng.randrange(150), vocabulary=4)) for i in range(60)
    ]
    expected = [
        (doc_id, item_id, distance, end)
        for doc_id, text in rows
        for item_id, item in items
        for distance, end in [reference_substring_distance(terms(item), terms(text))]
        if distance <= len(terms(item)) * error_percent // 100
    ]
    result = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        error_percent,
        block_bytes,
        min_terms=1,
    )
    assert expected
    assert_rows_equal(
        result.selectExpr("doc_id", "inline(matches)").drop("start"), expected
    )


def test_handles_edits_case_changes_and_edge_case_rows(spark):
    item = random_sentence("item", 30)
    contaminated_rows = [
        (1, f"{random_sentence(1, 50_000)} {item} {random_sentence(2, 5)}"),
        (2, item.upper().replace(" ", ",\n")),
        (
            3,
            " ".join(
                item.split()[:10]
                + ["six", "new", "words", "are", "put", "here"]
                + item.split()[10:]
            ),
        ),
        (None, item),
    ]
    clean_rows = [
        *make_edge_case_rows(),
        (4, replace_random_words(item, 8, seed=1)),
        (1, random_sentence(5, 30)),
    ]
    docs = documents(spark, [*contaminated_rows, contaminated_rows[1], *clean_rows])
    items = benchmark(spark, [(7, item), (7, item), (8, None), (None, "?!")])

    result = find_contamination(docs, items)
    assert result.count() == len(contaminated_rows) + 1 + len(clean_rows)
    assert_rows_equal(
        result.filter("contaminated").selectExpr("doc_id", "inline(matches)"),
        [
            (1, 7, 0, 50_000, 50_030),
            (2, 7, 0, 0, 30),
            (2, 7, 0, 0, 30),
            (3, 7, 6, 0, 36),
            (None, 7, 0, 0, 30),
        ],
    )
    filtered_df = drop_contaminated(docs, items)
    assert_columns_preserved(filtered_df, docs)
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)


def test_short_item_requires_whole_document_match(spark):
    seven_word_item = random_sentence("seven", 7)
    eight_word_item = random_sentence("eight", 8)
    items = benchmark(spark, [(1, "A."), (2, seven_word_item), (3, eight_word_item)])
    clean_rows = [
        (1, "This is a sentence."),
        (2, "a a"),
        (3, f"{seven_word_item} {random_sentence(1, 20)}"),
        (4, replace_random_words(seven_word_item, 1, seed=1)),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            (5, "(a)"),
            (6, seven_word_item.upper()),
            (7, f"{random_sentence(1, 20)} {eight_word_item}"),
        ],
    )
    assert_rows_equal(
        find_contamination(docs, items).selectExpr("doc_id", "inline(matches)"),
        [(5, 1, 0, 0, 1), (6, 2, 0, 0, 7), (7, 3, 0, 20, 28)],
    )
    assert_rows_equal(
        drop_contaminated(docs, items).select("doc_id", "text"), clean_rows
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert_rows_equal(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, False, [])],
    )
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()


def test_query_flags_contaminated_sample_documents(spark, sample, sample_rows):
    items = [
        " ".join(terms(text))
        for _, text in collect_rows(read_table(spark, sample, "benchmark"))
    ]
    expected = [
        (doc_id, any(item in " ".join(terms(text)) for item in items))
        for doc_id, text in sample_rows
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        benchmark_contamination(spark, sample).select("doc_id", "contaminated"),
        expected,
    )
