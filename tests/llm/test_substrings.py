"""Tests for substring deduplication (repeated passage removal)."""

import hashlib
from collections import Counter
from itertools import groupby

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    random_sentence,
    words,
)
from ticketloom.llm import substrings
from ticketloom.llm.queries import repeated_passages
from ticketloom.llm.substrings import remove_repeated_passages
from ticketloom.session import materialize


def reference_substring_dedup(rows, width):
    """Yield each document's ID, its words and a boolean mask of the words to remove."""
    word_lists = [words(text) for _, text in rows]
    windows = [
        [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        for tokens in word_lists
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), tokens, doc_windows in zip(rows, word_lists, windows):
        removal_mask = [False] * len(tokens)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[start : start + width] = [True] * width
        yield doc_id, tokens, removal_mask


def mask_to_intervals(removal_mask):
    runs = [
        list(run)
        for is_removed, run in groupby(
            range(len(removal_mask)), removal_mask.__getitem__
        )
        if is_removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def kept(tokens, removal_mask):
    return [word for word, is_removed in zip(tokens, removal_mask) if not is_removed]


@pytest.mark.parametrize("width", [1, 6, 35])
def test_intervals_and_text_match_reference(spark, no_broadcasts, width):
    passage = random_sentence("passage", 40)
    rows = make_edge_case_rows() + [
        (i, random_sentence(i, 60, vocabulary=4)) for i in range(30)
    ]
    rows += [
        (100 + i, f"{random_sentence(i, i)} {passage}\n{random_sentence(-i, 9)}")
        for i in range(30)
    ]
    result = remove_repeated_passages(documents(spark, rows), width).collect()
    assert sorted(
        repr(
            (
                row.doc_id,
                row.n_words,
                row.n_removed,
                list(map(tuple, row.removed)),
                words(row.text),
            )
        )
        for row in result
    ) == sorted(
        repr(
            (
                doc_id,
                len(tokens),
                sum(removal_mask),
                mask_to_intervals(removal_mask),
                kept(tokens, removal_mask),
            )
        )
        for doc_id, tokens, removal_mask in reference_substring_dedup(rows, width)
    )


def test_whitespace_is_ignored_in_matches_and_preserved_elsewhere(spark):
    rows = [
        (1, "keep\n\na  b\tc this\n"),
        (2, "a b c"),
        (3, "A b c"),
        (4, "x a b"),
        (5, "c y"),
    ]
    result = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert_rows_equal(result, [(1, "keep\n\nthis\n"), (2, ""), *rows[2:]])


def test_highly_compressible_duplicate_windows_are_not_broadcast(spark):
    result = remove_repeated_passages(
        documents(spark, enumerate([random_sentence("copy", 500)] * 300))
    )
    assert "Broadcast" not in get_executed_plan(result)
    assert_rows_equal(
        result.select("doc_id", "n_removed", "text"),
        [(doc_id, 500, "") for doc_id in range(300)],
    )


@pytest.mark.parametrize("count", [10, 20])
def test_partition_count_scales_with_text_size(spark, monkeypatch, count):
    plans = []
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 2_000)
    monkeypatch.setattr(
        substrings,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    rows = [
        (doc_id, f"own{doc_id} {random_sentence('passage', 40)}".ljust(2_000))
        for doc_id in range(count)
    ]
    result = remove_repeated_passages(documents(spark, rows)).select("doc_id", "text")
    assert_rows_equal(result, [(doc_id, f"own{doc_id} ") for doc_id in range(count)])
    assert f", {count}), REPARTITION_BY_NUM" in plans[0]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows)),
        [(1, 0, 0, [], "")] * len(rows),
    )


def test_query_matches_reference(spark, sample, sample_rows):
    expected = [
        (
            doc_id,
            len(tokens),
            sum(removal_mask),
            hashlib.sha256(" ".join(kept(tokens, removal_mask)).encode()).hexdigest(),
        )
        for doc_id, tokens, removal_mask in reference_substring_dedup(sample_rows, 35)
    ]
    result = repeated_passages(spark, sample).drop("removed")
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string>"
    )
    assert_rows_equal(result, expected)
