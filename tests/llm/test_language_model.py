"""Tests for Elias-Fano encoding, the n-gram trie and the language model."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    random_sentence,
    words,
)
from ticketloom.llm import parcels
from ticketloom.llm.elias_fano import EliasFano
from ticketloom.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from ticketloom.llm.lexicon import token_keys
from ticketloom.llm.ngram_trie import Alphabet, Edges, TrieLevel, TrieShard, open_shard
from ticketloom.llm.parcels import (
    partial_sum_by_key,
    merge_record_batches,
    pack_records,
    sum_by_key,
    unpack_records,
)
from ticketloom.llm.queries import document_likelihoods
from ticketloom.llm.smoothing import QUANTIZATION_STEP

END_TOKEN = ""


class ReferenceLanguageModel:
    """Reference implementation of an n-gram model with interpolated absolute discounting."""

    def __init__(self, texts, order, discount):
        self.order, self.discount = order, discount
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.totals, self.taken = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.taken[ngram[:-1]] += min(count, discount)
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text):
        tokens = (END_TOKEN, *words(ascii_lower(text)), END_TOKEN)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        context = ngram[:-1]
        if not context:
            return (self.counts[ngram] + 1) / (
                self.totals[()] + len(self.vocabulary) + 1
            )
        backoff_prob = self.probability(ngram[1:])
        discounted_count = max(self.counts[ngram] - self.discount, 0)
        return (
            (discounted_count + self.taken[context] * backoff_prob)
            / self.totals[context]
            if self.totals[context]
            else backoff_prob
        )

    def check(self, text, n_tokens, n_known, word_score, score):
        ngrams = self.grams(text)
        assert (n_tokens, n_known) == (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
        )
        assert word_score == pytest.approx(
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams), rel=1e-11
        )
        exact_score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        assert score == pytest.approx(
            exact_score, abs=n_tokens * self.order * QUANTIZATION_STEP / 2
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=300),
    st.lists(st.integers(0, 2**63 - 1)),
)
def test_elias_fano_returns_values_and_successors(values, targets):
    values = np.array(sorted(values), np.int64)
    targets = np.concatenate(
        [values, np.maximum(values - 1, 0), np.array(targets, np.int64)]
    )
    sequence = EliasFano.restore(iter(EliasFano.of(values).arrays()))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    indices, is_equal = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_indexed_lookup_matches_bulk_scan():
    values = np.sort(np.random.default_rng(1).zipf(1.2, 50_000) % 2**40)
    sequence = EliasFano.of(values)
    targets = np.concatenate([values[::500], values[::500] + 1])
    assert sequence[np.arange(0, 50_000, 500)].tolist() == values[::500].tolist()
    for batch in (targets, np.tile(targets, 100)):
        assert (
            sequence.successor(batch)[0].tolist()
            == np.searchsorted(values, batch).tolist()
        )


@settings(deadline=None)
@given(st.lists(st.text("aAbÉ\x00 \t\r\x1f", max_size=40), min_size=1))
def test_tokens_map_one_to_one_to_keys(texts):
    tokens = [token for text in texts for token in [*words(ascii_lower(text)), None]]
    offsets, keys = token_keys(pa.array(texts))
    assert np.diff(offsets).tolist() == [len(words(text)) + 1 for text in texts]
    assert (
        len(set(tokens)) == len(set(keys)) == len(set(zip(tokens, keys, strict=True)))
    )


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(1).integers(2**8 * 100_000, size=100_000))
    assert (
        sum(array.nbytes for array in EliasFano.of(values).arrays()) * 8 / len(values)
        < 8 + 5.1
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            *[st.integers(0, 300) | st.integers(-(2**63), 2**63 - 1)] * 2,
        )
    )
)
def test_pack_unpack_preserves_records_and_buckets(rows):
    buckets, *fields = np.array(rows, np.int64).reshape(-1, 3).T
    unpacked = unpack_records([pa.record_batch(pack_records(buckets, fields))] * 2, 2)
    assert sorted(
        (bucket, *record) for bucket, batch in unpacked for record in batch.T.tolist()
    ) == sorted(rows * 2)


def test_incremental_aggregation_matches_single_pass(monkeypatch):
    monkeypatch.setattr(parcels, "_SUMMED_AT_ONCE", 5)
    batches = np.random.default_rng(1).integers(4, size=(20, 2, 3))
    keys, sums = sum_by_key(batches, keys=1)
    assert (
        sums[np.argsort(keys)].tolist()
        == np.bincount(batches[:, 0].ravel(), batches[:, 1].ravel()).tolist()
    )
    for result in (
        merge_record_batches(batches, keys=1),
        partial_sum_by_key(np.concatenate(batches, axis=1), keys=1),
    ):
        assert sorted(zip(*result)) == sorted(zip(keys, sums))


def test_shard_is_queried_from_memory_mapped_file(tmp_path):
    def make_level(parent_count, *rows):
        parents, labels, scores = np.array(rows).T
        return TrieLevel.of(Edges.of(parents, labels), scores, parent_count)

    rare_key, max_key = 2**62, 2**63 - 1
    alphabet = Alphabet.of([np.array([max_key, 3, rare_key, rare_key])], dense=10)
    contexts = [make_level(1, (0, 3, -1), (0, 10, -700)), make_level(2, (0, 9, -20))]
    successors = [
        make_level(2, (0, 4, 100), (0, 11, 200), (1, 3, 5)),
        make_level(1, (0, 1, 3000)),
    ]
    cumulative_counts = EliasFano.of(np.array([0, 2**40, 2**40 + 5]))
    TrieShard(alphabet, cumulative_counts, contexts, successors).write(
        f"file:{tmp_path}/a shard"
    )
    allocated_bytes = pa.total_allocated_bytes()
    shard = open_shard(f"file:{tmp_path}/a shard")
    assert (
        pa.total_allocated_bytes() <= allocated_bytes
        and not shard.successors[0].labels.high.flags.writeable
    )
    ngrams = np.array(
        [
            [3, 9, max_key],
            [3, 9, 4],
            [3, 8, max_key],
            [3, 9, 3],
            [rare_key, 9, 3],
            [rare_key + 1, 9, 3],
        ]
    ).T
    counts, (bigram_scores, trigram_scores) = shard.score(ngrams[:-1], ngrams[-1])
    assert counts.tolist() == [*[2**40] * 4, 5, 0]
    assert (bigram_scores.tolist(), trigram_scores.tolist()) == (
        [199, 99, 199, -1, -695, 0],
        [2980, -20, 0, -20, 0, 0],
    )


@pytest.mark.parametrize(
    ("order", "discount", "ranked_words"), [(2, 0.75, 0), (3, 0.75, 40), (4, 2, 10**6)]
)
def test_scores_match_reference_across_shard_layouts(
    spark, no_broadcasts, tmp_path, order, discount, ranked_words
):
    train_rows = make_edge_case_rows() + [
        (i, random_sentence(i, i, vocabulary=5)) for i in range(80)
    ]
    train_rows.append(
        (
            99,
            random_sentence("frequent", 12_000, vocabulary=300).replace(
                " ", " of the "
            ),
        )
    )
    held_out_rows = [
        (
            100 + i,
            random_sentence(-i, 30, vocabulary=7) + " Unheard of wa the of the of",
        )
        for i in range(5)
    ]
    train_language_model(
        documents(spark, train_rows),
        str(tmp_path),
        order,
        discount,
        10_000,
        ranked_words,
    )
    model = LanguageModel.open(spark, str(tmp_path))
    docs = documents(spark, train_rows + held_out_rows)
    reference = ReferenceLanguageModel(
        [text for _, text in train_rows], order, discount
    )
    assert model.shards > 1 and len(model.lexicon.split_words) == (
        2 if ranked_words else 0
    )
    assert sum(
        reference.probability(("wa", word))
        for word in [*reference.vocabulary, "unheard"]
    ) == pytest.approx(1)

    scores = score_documents(docs, model, waves=order - 1).toArrow()
    assert Counter(scores["doc_id"].to_pylist()) == (
        counts_by_id := Counter(row[0] for row in train_rows + held_out_rows)
    )
    for row in scores.drop_columns("perplexity").to_pylist():
        if counts_by_id[doc_id := row.pop("doc_id")] == 1 or doc_id == 9100:
            reference.check(dict(train_rows + held_out_rows)[doc_id], **row)


def test_stores_singleton_ngrams_and_distinguishes_hash_prefix_collisions(spark):
    # The hashes of "w71663" and "w257881" share their first 31 bits.
    texts = [
        random_sentence("once", 30),
        random_sentence("twice", 20),
        random_sentence("twice", 20),
        "alpha w71663 omega",
    ]
    model = train_language_model(documents(spark, enumerate(texts)), ranked_words=0)
    reference = ReferenceLanguageModel(texts, 3, 0.75)
    distinct_by_order = Counter(map(len, reference.counts))
    bigrams, trigrams = open_shard(model.shard_url(0)).successors
    assert (model.shards, len(bigrams), len(trigrams)) == (
        1,
        distinct_by_order[2],
        distinct_by_order[3],
    )
    row = score_documents(
        documents(spark, [(1, "alpha w257881 omega")]), model, waves=1
    ).first()
    reference.check(
        "alpha w257881 omega", row.n_tokens, row.n_known, row.word_score, row.score
    )


def test_word_order_affects_held_out_perplexity(spark):
    sentences = [random_sentence(i, 8) for i in range(20)]
    rows = [
        (i, " ".join(sentences[(i * step) % 20] for step in range(5)))
        for i in range(60)
    ]
    fluent_text = f"{sentences[0]} {sentences[7]} {sentences[3]}"
    eval_df = documents(
        spark, [(1, fluent_text), (2, " ".join(reversed(fluent_text.split())))]
    )
    fluent_row, reversed_row = (
        score_documents(eval_df, train_language_model(documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        fluent_row.word_score == pytest.approx(reversed_row.word_score)
        and fluent_row.perplexity * 50 < reversed_row.perplexity
    )


def test_handles_empty_input_and_rejects_existing_model_folder(spark, tmp_path):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df, str(tmp_path))
    assert_rows_equal(
        score_documents(documents(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )
    assert score_documents(empty_df, model).isEmpty()
    with pytest.raises(FileExistsError):
        train_language_model(empty_df, str(tmp_path))


def test_query_excludes_held_out_documents_from_training(spark, sample, sample_rows):
    held_out_ids = {
        doc_id for doc_id, _ in sample_rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceLanguageModel(
        [text for doc_id, text in sample_rows if doc_id not in held_out_ids], 3, 0.75
    )
    result = document_likelihoods(spark, sample)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        *["bigint"] * 3,
        *["double"] * 3,
    ]
    for row, (doc_id, text) in zip(
        result.orderBy("doc_id").collect(), sorted(sample_rows), strict=True
    ):
        assert (row.doc_id, row.held_out, row.train_tokens) == (
            doc_id,
            doc_id in held_out_ids,
            reference.totals[()],
        )
        reference.check(text, row.n_tokens, row.n_known, row.base_score, row.score)
