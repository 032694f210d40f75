"""Tests for token counting and per-word encoding."""

import os
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    random_sentence,
)
from ticketloom.llm import encoders
from ticketloom.llm.queries import document_token_counts
from ticketloom.llm.token_counts import count_tokens

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])


@cache
def library_encoder(name):
    """Return a reference function that encodes a full text directly with the tokenizer library."""
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=str(TOKENIZER_DIR / name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(str(TOKENIZER_DIR / name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def own_encoder(name):
    return encoders.JsonEncoder((TOKENIZER_DIR / name).read_bytes())


def counts(rows, name):
    return [
        (doc_id, len((text or "").encode()), len(library_encoder(name)(text or "")))
        for doc_id, text in rows
    ]


def assert_encoding_matches_library(name, texts):
    offsets, token_ids = own_encoder(name).encode(pa.array(texts))
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library_encoder(name), texts)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text(" \n'sΣ1é́.<|") | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    assert_encoding_matches_library(name, texts)


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED_WORDS", 50)
    for seed in range(4):
        assert_encoding_matches_library(
            "word_bpe_49k.json", [random_sentence(seed, 40, vocabulary=100)]
        )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rng = random.Random(1)
    parts = [
        *EDGE_CASE_TEXTS[1:],
        " ",
        "   ",
        "\n",
        "the",
        "ing",
        "aaaa",
        "====",
        "😀",
        "international",
    ]
    rows = make_edge_case_rows() + [
        (i, "".join(rng.choices(parts, k=i))) for i in range(150)
    ]
    result = count_tokens(
        documents(spark, rows),
        str(TOKENIZER_DIR / name),
        chunk_chars=64,
        overlap_chars=32,
    ).toArrow()
    assert_rows_equal(result.drop_columns("n_chunks"), counts(rows, name))
    assert max(result["n_chunks"].to_pylist()) > 1000


def test_overlap_widens_until_token_boundary_is_stable(spark):
    rows = [
        (1, random_sentence(1, 500)),
        (2, f"{random_sentence(1, 200)} {'a' * 200} {random_sentence(2, 266)}"),
        (3, "a" * 3000),
    ]
    result = count_tokens(
        documents(spark, rows), "piece_bpe_32k.model", chunk_chars=100, overlap_chars=16
    )
    result = result.orderBy("doc_id").toArrow()
    assert_rows_equal(
        result.drop_columns("n_chunks"), counts(rows, "piece_bpe_32k.model")
    )
    n_chunks_narrow, n_chunks_widened, n_chunks_unsplit = result["n_chunks"].to_pylist()
    assert (
        n_chunks_narrow > 2 * n_chunks_widened
        and n_chunks_widened > n_chunks_unsplit == 1
    )


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark):
    assert count_tokens(documents(spark, []), "piece_bpe_32k.model").isEmpty()
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "byte_bpe_50k.tiktoken")


def test_query_matches_tokenizer_library(spark, sample, sample_rows):
    result = document_token_counts(spark, sample).drop("n_chunks")
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert_rows_equal(
        result,
        [(*row, row[2] > 4096) for row in counts(sample_rows, "piece_bpe_32k.model")],
    )
