"""End-to-end tests for the five-stage corpus pipeline."""

import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_sentence,
    words,
)
from tests.llm.test_packing import reference_pieces, validate_sequence_lengths
from ticketloom.session import materialize

BENCHMARK_ITEM = random_sentence("item", 25)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    banner = random_sentence("banner", 40)
    clean_rows = [(doc_id, random_sentence(doc_id, 60)) for doc_id in range(12)]
    rows = [
        (doc_id, f"Home | News | Sport\n{text}\n{banner}", f"site{doc_id}")
        for doc_id, text in clean_rows
    ]
    rows += [
        (20, "Too short."),
        (21, banner),
        (22, replace_random_words(clean_rows[3][1], 1, 1)),
        (23, f"{random_sentence(23, 60)} {BENCHMARK_ITEM}"),
    ]
    docs = input_df = documents(spark, rows + make_edge_case_rows())
    valid_edge_cases = [
        row
        for row in make_edge_case_rows()
        if len(set(words(row[1]))) >= 10 and row[1].endswith(".")
    ]

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_id in zip(filters, (20, 21, 22, 23), strict=True):
        docs = materialize(stage(spark, docs, folder))
        assert_columns_preserved(docs, input_df)
        assert_rows_equal(
            docs.filter("doc_id < 99").select("doc_id"),
            [(n,) for n in [*range(12), *range(dropped_id + 1, 24)]],
        )
        edge_case_df = docs.filter("(doc_id < 99) is not true").select("doc_id", "text")
        assert_rows_equal(
            edge_case_df,
            valid_edge_cases if dropped_id < 22 else list(set(valid_edge_cases)),
        )
    assert_rows_equal(docs.filter("doc_id < 99").select("doc_id", "text"), clean_rows)

    packed_df = materialize(pack(spark, docs, folder))
    validate_sequence_lengths(packed_df, 2048)
    expected = [
        piece[:4]
        for piece in reference_pieces(docs.select("doc_id", "text").collect(), 2048)
    ]
    assert_rows_equal(packed_df.select("doc_id", "piece", "start", "length"), expected)


def test_packs_one_complete_copy_of_each_article_regardless_of_site_count(
    spark, folder
):
    article = f"{random_sentence('first', 40)}\n{random_sentence('second', 40)}"
    rows = [(site, article, f"site{site}") for site in range(12)] + [
        (12, replace_random_words(article, 1, 1), "site0")
    ]
    rows += [
        (
            1000 * num_sites + site,
            f"{random_sentence(num_sites, 250)}\n{random_sentence(-num_sites, 250)}\nBy writer number {site}.",
            f"site{site}",
        )
        for num_sites in (9, 10, 200)
        for site in range(num_sites)
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", "piece", "start", "length"
    )
    assert_rows_equal(
        packed_df,
        [
            piece[:4]
            for piece in reference_pieces(
                [row[:2] for row in rows if row[0] % 1000 == 0], 2048
            )
        ],
    )


def test_empty_corpus_produces_no_pieces(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
