"""Packing tokenised documents into fixed-length training sequences, splitting only those that are too long.

Pieces are sorted by length and assigned round-robin to *pools* of bounded size, so every pool has the same
length distribution. Each pool is bin-packed by an island-model grouping genetic algorithm, whose *islands*
run as separate Spark tasks. Between epochs, a shuffle migrates each island's best packing to the next island.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.arrays import lengths_to_offsets, concat_ranges
from ticketloom.llm.encoders import BroadcastTokenizer, load
from ticketloom.llm.evolution import Island
from ticketloom.llm.tasks import Columns, map_groups, map_texts
from ticketloom.llm.texts import keyed_texts, unique_column_name
from ticketloom.operators.ranking import with_position
from ticketloom.session import materialize

_ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class SearchConfig:
    """Search budget per pool of ``pool_pieces`` pieces. Each island generates ``children`` offspring per epoch."""

    pool_pieces: int = 16_384
    islands: int = 4
    population: int = 8
    epochs: int = 3
    children: int = 60
    seed: int = 0


def _split_batch(
    docs: pa.RecordBatch, tokenizer: BroadcastTokenizer, capacity: int, end_id: int
) -> Columns:
    offsets, ids = load(tokenizer).encode(docs["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype(_ID_TYPE, copy=False)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
    pieces = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(doc_lengths[doc_indices] - pieces * capacity, capacity)
    byte_offsets = pa.array(lengths_to_offsets(lengths) * _ID_TYPE.itemsize, pa.int32())
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "piece": pieces,
        "start": pieces * capacity,
        "length": lengths,
        "ids": pa.Array.from_buffers(
            pa.binary(),
            len(pieces),
            [None, byte_offsets.buffers()[1], pa.py_buffer(ids)],
        ),
    }


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise and split documents into (doc_id, piece, start, length, ids), with ``ids`` as little-endian uint32.

    ``end_id`` is appended to each document's tokens. A document is split only if it then exceeds
    ``capacity``, in which case every piece but the last is full. A null or empty text yields only ``end_id``.
    Rows are processed independently, so ``doc_id`` may be null or duplicated. Empty input produces empty output.
    """
    tokenizer = BroadcastTokenizer.of(docs.sparkSession, tokenizer_path)
    return map_texts(
        keyed_texts(docs).drop("row_key"),
        partial(_split_batch, tokenizer=tokenizer, capacity=capacity, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _run_epoch(
    residents: pa.Table, capacity: int, search: SearchConfig, epoch: int
) -> pa.Table:
    """Evolve one island for an epoch. Return its survivors, plus a copy of the best to migrate to the next island."""
    pool_id = residents["pool"][0].as_py()
    island_id = residents["island"][0].as_py()
    lengths = residents["lengths"][0].values.to_numpy()
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([search.seed, pool_id, island_id, epoch]),
    )
    initial_population = [
        bins.values.to_numpy() for bins in residents["bins"].drop_null()
    ]
    survivors = island.evolve(initial_population, search.population, search.children)
    island_ids = [island_id] * len(survivors) + [(island_id + 1) % search.islands]
    packings = [*survivors, survivors[0]]
    return pa.table(
        {
            "pool": [pool_id] * len(packings),
            "lengths": [lengths] * len(packings),
            "island": pa.array(island_ids, pa.int32()),
            "bins": [packing.bins for packing in packings],
            "cost": [list(packing.cost) for packing in packings],
        }
    )


def _evolve_pools(pooled: DataFrame, capacity: int, search: SearchConfig) -> DataFrame:
    """Bin-pack (pool, length) rows into (pool, item, bin) assignments. Items are numbered by ascending length."""
    packings = (
        pooled.groupBy("pool")
        .agg(F.expr("sort_array(collect_list(int(length))) as lengths"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(search.islands - 1)))
        )
        .withColumns(
            {name: F.lit(None).cast("array<long>") for name in ("bins", "cost")}
        )
    )
    for epoch in range(search.epochs):
        packings = map_groups(
            packings,
            ["pool", "island"],
            F.col("pool") * search.islands + F.col("island"),
            partial(_run_epoch, capacity=capacity, search=search, epoch=epoch),
            "pool long, lengths array<int>, island int, bins array<long>, cost array<long>",
        )
    best_packings = packings.groupBy("pool").agg(
        F.expr("min(struct(cost, bins)).bins as bins")
    )
    return best_packings.select("pool", F.posexplode("bins").alias("item", "bin"))


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing existing columns of those names.

    ``pieces`` only requires a ``length`` from 1 to ``capacity``; any other length raises ValueError. Every
    row, including duplicates, is assigned exactly once, and no sequence has gaps or exceeds the capacity.
    No pool uses more sequences than best-fit decreasing would. Ties between pieces of equal length are
    broken arbitrarily, but the lengths in each sequence are deterministic.
    """
    key_col = unique_column_name(pieces, "piece_key")
    keyed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            key_col, F.monotonically_increasing_id()
        )
    )
    short_count, invalid_count = keyed.selectExpr(
        f"count_if(length < {capacity})",
        f"count_if((length between 1 and {capacity}) is not true)",
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")

    n_pools = max(math.ceil(short_count / search.pool_pieces), 1)
    ranked = with_position(
        keyed.select(key_col, "length"), [F.col("length"), F.col(key_col)], "rank"
    ).selectExpr(
        key_col,
        "length",
        "rank - 1 as rank",
        f"(rank - 1) % {n_pools} as pool",
        f"(rank - 1) div {n_pools} as item",
    )
    pooled = ranked.filter(F.col("length") < capacity)
    packed_pieces = (
        pooled.join(_evolve_pools(pooled, capacity, search), ["pool", "item"])
        .withColumn("sequence_id", F.col("bin") * n_pools + F.col("pool"))
        .withColumn(
            "offset",
            F.expr(
                "sum(length) over (partition by sequence_id order by item desc) - length"
            ),
        )
        .select(key_col, "sequence_id", "offset")
    )
    # Each full piece gets its own sequence. Its rank exceeds every id the pools can use, so ids cannot collide.
    full_pieces = ranked.filter(F.col("length") == capacity).selectExpr(
        key_col, "rank as sequence_id", "0L as offset"
    )
    return keyed.join(packed_pieces.unionByName(full_pieces), key_col).drop(key_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences of (sequence_id, length, offsets, ids).

    ``offsets`` holds the start of each piece. Every piece is included regardless of its document id, and
    other columns are ignored. No sequence exceeds the packing capacity. Empty input produces empty output.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "length",
            "pieces.offset as offsets",
            "reduce(pieces.ids, x'', (a, b) -> a || b) as ids",
        )
    )
