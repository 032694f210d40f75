"""Tests for document splitting, the bin-packing genetic algorithm and sequence packing."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, random_sentence
from tests.llm.test_tokens import library_encoder
from ticketloom.llm.evolution import Island
from ticketloom.llm.packing import (
    SearchConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from ticketloom.llm.queries import packed_documents

TOKENIZER = "word_bpe_49k.json"


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*library_encoder(TOKENIZER)(text or ""), 0], "<u4")
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def validate_sequence_lengths(packed_df, capacity):
    """Assert that no sequence has gaps or exceeds ``capacity``, then return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


def make_triplet_lengths(num_bins):
    """Generate ``num_bins`` triplets of lengths that each sum to 1000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def fewest_bins(lengths, capacity, bin_loads=()):
    """Return the minimum bin count by exhaustively trying each length in every open bin and in a new one."""
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = [
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate((*bin_loads, 0))
    ]
    return min(
        fewest_bins(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def test_small_pools_match_brute_force_optimum():
    num_better_than_best_fit = 0
    for seed in range(60):
        rng = np.random.default_rng(seed)
        lengths = rng.integers(18, 48, 9)
        island = Island(lengths, 100, rng)
        optimum = fewest_bins(lengths.tolist(), 100)
        assert len(island.evolve([], size=8, children=400)[0].fills) == optimum
        num_better_than_best_fit += len(island.best_fit(np.full(9, -1)).fills) > optimum
    assert num_better_than_best_fit > 5


def test_crossover_injects_whole_bins_and_reinserts_displaced_pieces():
    island = Island(np.array([5, 4, 3, 3, 3, 2]), 10, np.random.default_rng(0))
    receiver = island.best_fit(np.full(6, -1))
    donor = island.best_fit(np.array([0, 1, 0, 1, 1, 0]))
    assert sorted(receiver.fills) == [2, 9, 9]
    assert island.crossover(receiver, donor).fills.tolist() == [10, 10]


def test_evolution_beats_best_fit_decreasing_and_stays_valid():
    lengths = make_triplet_lengths(40)
    island = Island(lengths, 1000, np.random.default_rng(0))
    population = island.evolve([], size=8, children=400)
    assert all(
        0 < solution.fills.min() and np.bincount(solution.bins, lengths).max() <= 1000
        for solution in population
    )
    assert (
        len(population[0].fills)
        <= 42
        < 45
        <= len(island.best_fit(np.full(120, -1)).fills)
    )


def test_island_adopts_better_migrant():
    [best] = Island(make_triplet_lengths(40), 1000, np.random.default_rng(0)).evolve(
        [np.arange(120) % 40], size=8, children=5
    )
    assert best.fills.tolist() == [1000] * 40


def test_islands_improve_initial_packing_regardless_of_partitioning(
    spark, no_broadcasts
):
    lengths = [*make_triplet_lengths(60).tolist(), 1000, 1000]
    pieces = spark.createDataFrame(
        [(length, "x", "x") for length in lengths],
        "length int, offset string, pool string",
    )
    baseline_lengths = validate_sequence_lengths(
        pack_pieces(
            pieces,
            1000,
            SearchConfig(90, islands=1, population=1, epochs=1, children=0),
        ),
        1000,
    )
    evolved_lengths = validate_sequence_lengths(
        pack_pieces(pieces, 1000, SearchConfig(90)), 1000
    )
    assert (
        sum(evolved_lengths) == sum(lengths)
        and len(evolved_lengths) <= len(baseline_lengths) - 4
    )
    assert (
        validate_sequence_lengths(
            pack_pieces(pieces.repartition(5), 1000, SearchConfig(90)), 1000
        )
        == evolved_lengths
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a " * 255),
        (2, "a " * 256),
        *((10 + size, random_sentence(size, size)) for size in range(90)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), TOKENIZER, 256),
        256,
        SearchConfig(pool_pieces=50),
    ).cache()
    validate_sequence_lengths(packed_df, 256)
    joined_df = packed_df.drop("ids").join(
        assemble_sequences(packed_df).drop("length"), "sequence_id"
    )
    assert_rows_equal(
        joined_df.selectExpr(
            "doc_id",
            "piece",
            "start",
            "length",
            "substring(ids, offset * 4 + 1, length * 4)",
        ),
        list(reference_pieces(rows, 256)),
    )
    packed_df.unpersist()


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    empty_df = pack_pieces(split_into_pieces(documents(spark, []), TOKENIZER))
    assert empty_df.isEmpty() and assemble_sequences(empty_df).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (5,), (11,), (None,)], "length int"), 10
        )


def test_query_sequence_count_is_near_lower_bound(spark, sample, sample_rows):
    result = packed_documents(spark, sample)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(sample_rows, 2048)
    ]
    assert_rows_equal(result.drop("sequence_id", "offset"), expected)
    sequence_lengths = validate_sequence_lengths(result, 2048)
    assert len(sequence_lengths) <= sum(sequence_lengths) // 2048 + 2
