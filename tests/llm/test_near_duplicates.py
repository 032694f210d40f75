"""Tests for near-duplicate detection and removal."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_rows,
    get_executed_plan,
    random_sentence,
    words,
)
from ticketloom.llm import near_duplicates
from ticketloom.llm.minhash import SimilarityConfig, shingle_sets, compute_signatures
from ticketloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ticketloom.llm.queries import near_duplicate_groups
from ticketloom.llm.tasks import map_groups


def reference_near_duplicates(rows):
    shingles = {}
    for doc_id, text in rows:
        tokens = words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        } - {()}
    components = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if component_id == high else component_id
                for doc_id, component_id in components.items()
            }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in shingles
    ]


def test_minhash_collision_rate_matches_independent_permutations():
    texts = [
        " ".join(random_sentence(seed, 84).split()[:length])
        for seed in range(2000)
        for length in (84, 64)
    ]
    signatures = compute_signatures(*shingle_sets(pa.array(texts), 5), 128)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(96, abs=0.5)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.75 * 0.25), rel=0.08)
    assert 64 < SimilarityConfig().min_collisions <= collisions.min()


@pytest.mark.parametrize("block_documents", [128, 3])
def test_components_match_brute_force(spark, no_broadcasts, block_documents):
    base_text = random_sentence("base", 150)
    boundary_words = random_sentence("tie", 85).split()
    chain_words = random_sentence("chain", 400).split()
    long_text = random_sentence("long", 30_000)
    texts = [
        *(replace_random_words(base_text, 2 + i % 6, i) for i in range(120)),
        *(" ".join(boundary_words[:length]) for length in (64, 84)),
        *(" ".join(boundary_words[::-1][:length]) for length in (64, 85)),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, 0, -10)),
        *[
            random_sentence("copy", 30),
            random_sentence("copy", 30).upper().replace(" ", "\n "),
        ]
        * 40,
        *EDGE_CASE_TEXTS * 2,
        *[
            "É a",
            "é a",
            "one two",
            "two one",
            long_text,
            replace_random_words(long_text, 300, 1),
        ],
    ]
    rows = list(enumerate(texts, -50))
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), block_documents=block_documents),
        reference_near_duplicates(rows),
    )


def test_avoids_all_pairs_comparison_for_near_duplicates_and_template_pages(
    spark, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        near_duplicates,
        "map_groups",
        lambda rows, *args: captured_dfs.append(rows) or map_groups(rows, *args),
    )
    duplicates = [
        (doc_id, replace_random_words(random_sentence("copy", 200), 1, doc_id))
        for doc_id in range(1500)
    ]
    pages = [
        (doc_id, f"{random_sentence('template', 104)} {random_sentence(doc_id, 20)}")
        for doc_id in range(1500, 3000)
    ]
    result = find_near_duplicates(documents(spark, duplicates + pages)).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        result, [(doc_id, 0 if doc_id < 1500 else doc_id) for doc_id in range(3000)]
    )
    assert captured_dfs[0].count() < 20 * 3000 and captured_dfs[1].isEmpty()


def make_template_pages(num_pairs: int) -> list[tuple[int, str]]:
    """Build pairs of pages that differ by one extra word; similarity across pairs is just below the threshold."""
    return [
        (
            n,
            f"{random_sentence('template', 104)} {random_sentence(n // 2, 20)}{' more' * (n % 2)}",
        )
        for n in range(2 * num_pairs)
    ]


@pytest.mark.parametrize(
    "bare",
    [[], [(-1, random_sentence("template", 104))]],
    ids=["twins", "twins and the bare template"],
)
def test_shuffled_shingle_sets_scale_linearly_with_template_pages(
    spark, monkeypatch, bare
):
    captured_dfs, counts = [], []
    monkeypatch.setattr(
        near_duplicates,
        "map_groups",
        lambda rows, *args: captured_dfs.append(rows) or map_groups(rows, *args),
    )
    for num_pairs in (1000, 4000):
        rows = make_template_pages(num_pairs) + bare
        result = find_near_duplicates(documents(spark, rows)).select(
            "doc_id", "component_id"
        )
        assert_rows_equal(
            result,
            [(doc_id, -1 if bare else doc_id - doc_id % 2) for doc_id, _ in rows],
        )
        counts.append(sum(df.count() for df in captured_dfs))
        captured_dfs.clear()
    assert counts[1] < 5 * counts[0] and counts[1] < 30 * len(rows)


def test_template_pages_near_similarity_threshold_match_brute_force(spark):
    template = random_sentence("template", 104).split()
    rows = [
        (
            n,
            " ".join(
                [*template[n % 7 : 104 - n % 5], random_sentence(n // 3, 14 + n % 23)]
            ),
        )
        for n in range(240)
    ]
    expected = reference_near_duplicates(rows)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), block_documents=2), expected
    )


def test_shingle_sets_are_not_broadcast_even_when_files_are_small(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        near_duplicates,
        "map_groups",
        lambda rows, *args: captured_dfs.append(rows) or map_groups(rows, *args),
    )
    find_near_duplicates(
        documents(
            spark,
            [
                (doc_id, replace_random_words(random_sentence("copy", 200), 1, doc_id))
                for doc_id in range(3)
            ],
        )
    )
    assert "SortMergeJoin [row_key" in get_executed_plan(captured_dfs[0])


def test_filter_removes_near_duplicates_and_duplicate_rows(spark):
    text = random_sentence("copy", 100)
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (3, text),
            (3, text),
            (2, replace_random_words(text, 1, 1)),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert_columns_preserved(deduplicated_df, docs)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [
            *set(make_edge_case_rows()),
            (2, replace_random_words(text, 1, 1)),
            (None, text),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_shingles(spark, rows):
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows)), reference_near_duplicates(rows)
    )


def test_query_matches_brute_force(spark, sample, sample_rows):
    result = near_duplicate_groups(spark, sample)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert_rows_equal(result, reference_near_duplicates(sample_rows))
