"""Tests for word tokenization, rolling hashes and batch slicing."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, words
from ticketloom.llm.arrays import group_by_bucket
from ticketloom.llm.tasks import SLICE_BYTES, map_texts
from ticketloom.llm.texts import draw, keyed_texts
from ticketloom.llm.words import RollingHash, EncodedWords, hash_words


def to_word_lists(encoded: EncodedWords) -> list[list[str]]:
    flat_words = encoded.distinct.take(encoded.codes).to_pylist()
    return [flat_words[start:end] for start, end in pairwise(encoded.bounds)]


@settings(deadline=None)
@given(
    st.lists(
        st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0abé😀")
        | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
def test_words_are_split_on_ascii_whitespace_only(texts):
    assert to_word_lists(EncodedWords.of(pa.array(["cut off", *texts]).slice(1))) == [
        words(text) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("a\x00é", min_size=1, max_size=20), min_size=1))
def test_hash_covers_entire_word_and_ignores_adjacent_words(input_words):
    hashes = hash_words(pa.array(["cut off", *input_words]).slice(1)).tolist()
    assert hashes == [hash_words(pa.array([word]))[0] for word in input_words]
    assert len(set(hashes)) == len(set(input_words))


def test_upper_32_hash_bits_have_expected_collision_rate():
    hashes = hash_words(pa.array([f"number-{i}" for i in range(1_000_000)]))
    assert 80 < len(hashes) - len(np.unique(hashes >> 32)) < 160


def test_term_extraction_lowercases_strips_punctuation_and_splits_unspaced_scripts():
    texts = pa.array(["Don't PANIC, Émile-2!", "...", "汉字ok"])
    assert to_word_lists(EncodedWords.terms_of(texts)) == [
        ["don", "t", "panic", "émile", "2"],
        [],
        ["汉", "字", "ok"],
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=40), min_size=1), st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, width):
    encoded = EncodedWords.of(pa.array(texts))
    _, starts = encoded.windows(width)
    ngrams = [
        tuple(tokens[start : start + width])
        for tokens in map(words, texts)
        for start in range(len(tokens) - width + 1)
    ]
    hashes = RollingHash(encoded).of(starts, width).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_group_by_bucket_returns_one_list_per_bucket():
    batch = pa.record_batch(
        group_by_bucket(np.array([300, 2, 300]), value=np.array([7, 8, 9]))
    )
    assert batch.to_pydict() == {"bucket": [2, 300], "value": [[8], [7, 9]]}


def test_map_texts_limits_slice_size(spark):
    docs = spark.range(0, 10, 1, 1).select(
        F.repeat(F.lit("x"), SLICE_BYTES // 4).alias("text")
    )
    assert_rows_equal(
        map_texts(docs, lambda batch: {"rows": [len(batch)]}, "rows long"),
        [(4,), (4,), (2,)],
    )


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    sampled_rows = draw(spark.range(0, 50_000, 1, 7), 300).collect()
    assert len(sampled_rows) == 300 and draw(spark.range(5), 300).count() == 5
    assert_rows_equal(draw(spark.range(0, 50_000, 1, 2), 300), sampled_rows)


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is corrupted on purpose.
    docs = spark.sql("select 1 as doc_id, string(x'61ff62') as text")
    assert_rows_equal(keyed_texts(docs).select("text"), [("a�b",)])
