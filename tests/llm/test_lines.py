"""Tests for cross-site boilerplate detection and removal."""

from collections import defaultdict

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_sentence,
)
from tests.llm.test_near_duplicates import reference_near_duplicates as plain_groups
from ticketloom.llm.lines import (
    find_boilerplate,
    remove_boilerplate,
    find_cross_site_lines,
)
from ticketloom.llm.queries import boilerplate_lines
from ticketloom.llm.texts import read_table


def reference_line_dedup(rows, min_sites):
    def split_and_trim(text):
        return [line.strip(" \t\r\x0b\x0c") for line in (text or "").split("\n")]

    def find_shared_lines(line_site_pairs):
        sites_by_line = defaultdict(set)
        for line, site in line_site_pairs:
            sites_by_line[line].add(site)
        return {
            line
            for line in sites_by_line
            if line and len(sites_by_line[line]) >= min_sites
        }

    pages = [(text, site) for _, text, site in rows if site is not None]
    candidate_lines = find_shared_lines(
        (line, site) for text, site in pages for line in split_and_trim(text)
    )
    candidate_pages = [
        (page_index, text)
        for page_index, (text, _) in enumerate(pages)
        if candidate_lines & set(split_and_trim(text))
    ]
    sites_by_line_group = defaultdict(set)
    for page_index, _, group, _ in plain_groups(candidate_pages):
        for line in candidate_lines & set(split_and_trim(pages[page_index][0])):
            sites_by_line_group[line, group].add(pages[page_index][1])
    boilerplate = find_shared_lines(
        (line, group if len(sites) > 1 else min(sites))
        for (line, group), sites in sites_by_line_group.items()
    )
    for doc_id, text, _ in rows:
        removed_indices = {
            i for i, line in enumerate(split_and_trim(text)) if line in boilerplate
        }
        cleaned_text = text and "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed_indices
        )
        yield doc_id, sorted(removed_indices), cleaned_text


def make_skewed_site_rows():
    """Build rows where line n appears on n sites and one site has a third of the pages, sharing a site-specific line."""
    rows = [(doc_id, text, None) for doc_id, text in make_edge_case_rows()]
    for site in range(12):
        shared_lines = [
            f"{' ' * (site % 2)}On {num_sites} sites.\r"
            for num_sites in range(site + 1, 13)
        ]
        rows.append(
            (
                site,
                "\n".join(
                    [
                        random_sentence(site, 9),
                        *shared_lines,
                        "",
                        random_sentence(-site - 1, 9),
                    ]
                ),
                f"site{site}",
            )
        )
    rows += [
        (
            100 + page,
            f"Our own motto.\n{random_sentence(100 + page, 9)}\nOn 3 sites.",
            "site0",
        )
        for page in range(15)
    ]
    return [
        *rows,
        (200, "On 9 sites.\n", None),
        (201, "On 3 sites.\nOn 12 sites.\n" * 40_000, None),
    ]


def test_removals_match_brute_force(spark, no_broadcasts):
    assert_rows_equal(
        find_boilerplate(documents(spark, make_skewed_site_rows()), min_sites=4),
        list(reference_line_dedup(make_skewed_site_rows(), 4)),
    )


def test_removes_only_boilerplate_from_mirrored_documents(spark, no_broadcasts):
    article = f"{random_sentence('first', 20)}\n{random_sentence('second', 20)}"
    mirrored_rows = [
        (300 + site, f"{article}\nOn 12 sites.{' ' * site}", f"site{site}")
        for site in range(4)
    ]
    rows = [
        *make_skewed_site_rows(),
        *mirrored_rows,
        mirrored_rows[0],
        (304, f"{article}\nOn 12 sites.", None),
    ]
    result = find_boilerplate(documents(spark, rows), min_sites=4)
    assert_rows_equal(result, list(reference_line_dedup(rows, 4)))
    assert_rows_equal(
        result.filter("doc_id between 300 and 304").select("removed_lines", "text"),
        [([2], article)] * 6,
    )


def test_removes_footer_and_preserves_article_regardless_of_site_count(spark):
    articles = [
        (
            1000 * num_sites + site,
            f"{random_sentence(num_sites, 60)}\n\n{random_sentence(-num_sites, 60)}{byline * (site > 3)}",
            f"site{site}",
        )
        for num_sites in (4, 9, 10, 200)
        for site in range(num_sites)
        for byline in [f"\nBy writer number {site}."]
    ]
    pages = [
        (doc_id, f"{text}\nAll rights reserved.", site)
        for doc_id, text, site in articles
    ]
    assert_rows_equal(
        remove_boilerplate(documents(spark, pages)).select("doc_id", "text", "source"),
        articles,
    )


def test_removes_line_on_four_sites_unless_shared_only_by_near_duplicates(
    spark, no_broadcasts
):
    article = "\n".join(random_sentence(f"paragraph {i}", 20) for i in range(8))
    clean_rows = [
        (
            site,
            random_sentence(site, 30) + "\nOn three sites." * (site < 3),
            f"site{site}",
        )
        for site in range(4)
    ]
    pages = [
        (doc_id, f"{text}\nAll rights reserved.", site)
        for doc_id, text, site in clean_rows
    ]
    unchanged_rows = [
        (
            10 + site,
            f"{replace_random_words(article, 1, site)}\nOur own motto.",
            f"site{site}",
        )
        for site in range(9)
    ]
    unchanged_rows += [
        (20 + page, f"{random_sentence(20 + page, 30)}\nOur own motto.", "site0")
        for page in range(4)
    ]
    unchanged_rows += [unchanged_rows[0], (None, article, None)]
    docs = documents(spark, pages + unchanged_rows)
    expected = [row[:2] for row in clean_rows + unchanged_rows]
    for operator in (find_boilerplate, remove_boilerplate):
        assert_rows_equal(operator(docs).select("doc_id", "text"), expected)


def test_uses_exact_site_counts_near_threshold(spark):
    occurrences = spark.range(1, 161).selectExpr(
        "id as line", "explode(sequence(1L, id * 50)) as row_key"
    )
    result = find_cross_site_lines(
        occurrences.selectExpr("*", "xxhash64(line, row_key) as site"), 4000
    ).collect()
    assert sorted(row.line for row in result) == list(range(80, 161))
    assert all(row.sites == row.line * 50 for row in result if row.exact)
    assert {row.exact for row in result if row.line < 90} == {True}
    assert {row.exact for row in result if row.line > 120} == {False}


def test_filter_drops_only_all_boilerplate_documents(spark):
    docs = documents(spark, make_skewed_site_rows())
    filtered_df = remove_boilerplate(docs, min_sites=4)
    assert_columns_preserved(filtered_df, docs)
    expected = [
        (doc_id, text)
        for doc_id, _, text in reference_line_dedup(make_skewed_site_rows(), 4)
        if doc_id != 200
    ]
    assert_rows_equal(filtered_df.select("doc_id", "text"), expected)


def test_handles_empty_input_and_rejects_invalid_min_sites(spark):
    assert remove_boilerplate(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two sites"):
        find_boilerplate(documents(spark, []), min_sites=1)


def test_query_matches_brute_force(spark, sample):
    rows = collect_rows(
        read_table(spark, sample, "documents").select("doc_id", "text", "source")
    )
    assert_rows_equal(
        boilerplate_lines(spark, sample).drop("n_removed"),
        list(reference_line_dedup(rows, 4)),
    )
