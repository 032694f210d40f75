"""Near-duplicate clustering using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated, with the first as their representative.
2. Each representative is indexed under every (coordinate, value) of its signature, and Spark computes
   the posting list lengths. If two documents collide in T of K coordinates, one of those is among the
   K - T + 1 rarest of both: their *prefixes*. Most documents share no prefix list and are pruned here.
3. Posting lists with the same first document form a *cell*, so a document is shuffled once per cell
   instead of once per list. Cells are split into blocks of bounded size, and each task joins a *tile*
   of one or two blocks: it counts collisions and verifies candidate pairs on their full shingle sets.
4. The first pass self-joins each block, which is enough to merge a large group of near-duplicates.
5. Large cells that still contain several groups are mostly pages sharing a template, which collide often
   without being near-duplicates. Their documents are reindexed under as many of their rarest shingles
   as the threshold requires, then pruned using an exact bound on the overlap. A second pass joins the
   new cells. No edge is lost, and the shared template alone produces no candidate pairs.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import quoted
from ticketloom.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    parent_indices,
    to_lists,
)
from ticketloom.llm.minhash import (
    SimilarityConfig,
    link_tile,
    shingle_sets,
    compute_signatures,
)
from ticketloom.llm.tasks import Columns, map_groups, map_texts
from ticketloom.llm.texts import join_results, join_lists, keyed_texts
from ticketloom.operators.graph import connected_components
from ticketloom.operators.sieve import BitmapFilter
from ticketloom.session import materialize

# Approximate block size in shingles, and in documents when the documents are short.
BLOCK_SHINGLES = 2**20
BLOCK_DOCUMENTS = 128


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel())


def _sketch_batch(docs: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    offsets, shingles = shingle_sets(docs["text"], similarity.width)
    return {
        "row_key": docs["row_key"],
        "doc_id": docs["doc_id"],
        "n_shingles": np.diff(offsets),
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in pairwise(offsets)
        ],
        "signature": _matrix_to_lists(
            compute_signatures(offsets, shingles, similarity.coordinates)
        ),
    }


def _compute_shingle_sets(
    docs: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    """Compute shingle sets and signatures truncated to 16 bits.

    The low bits are enough within a tile, where a spurious collision only costs an extra comparison.
    """
    offsets, shingles = shingle_sets(docs["text"], similarity.width)
    minhash = compute_signatures(offsets, shingles, similarity.coordinates).astype(
        np.int16
    )
    return {
        "row_key": docs["row_key"],
        "signature": _matrix_to_lists(minhash),
        "shingles": to_lists(offsets, shingles),
    }


def _build_cell_members(
    representatives: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Return each document's postings and weight per cell, as (cell, row_key, prefix, group, n_shingles, load)."""
    postings = representatives.select("row_key", F.posexplode("signature")).select(
        "row_key", F.xxhash64("pos", "col").alias("posting")
    )
    posting_stats = postings.groupBy("posting").agg(
        F.count("*").alias("length"), F.min("row_key").alias("cell")
    )
    # Singleton lists are always the rarest, so the prefix excludes only a document's T - 1 longest shared lists.
    suffix_length = similarity.min_collisions - 1
    load = F.least(
        F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // block_documents)),
        F.lit(BLOCK_SHINGLES),
    )
    return (
        postings.join(materialize(posting_stats.filter("length > 1")), "posting")
        .groupBy("row_key")
        .agg(F.expr("sort_array(collect_list(struct(length, posting, cell))) as lists"))
        .filter(F.size("lists") > suffix_length)
        .select(
            "row_key", F.inline(F.slice("lists", 1, F.size("lists") - suffix_length))
        )
        .groupBy("row_key", "cell")
        .agg(F.collect_list("posting").alias("prefix"))
        .join(
            representatives.selectExpr("row_key", "original as group", "n_shingles"),
            "row_key",
        )
        .withColumn("load", load)
    )


def _block_count(load: Column) -> Column:
    return F.ceil(load / BLOCK_SHINGLES)


def _block(salt: Column, block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("cell", "row_key", salt), F.col(block_count_col))


def _tiles_within_blocks(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Build one self-join tile per block. Multi-block cells are partitioned with two salts so their groups overlap."""
    return (
        members.join(cells, "cell")
        .withColumn("draw", F.explode(F.expr("if(blocks > 1, array(0, 1), array(0))")))
        .withColumn(
            "tile", F.col("draw") * F.col("blocks") + _block(F.col("draw"), "blocks")
        )
        .withColumns({"left": F.lit(True), "right": F.lit(True)})
    )


def _count_shingle_frequencies(sets: pa.Table) -> pa.Table:
    """Return the document frequency and the minimum and maximum group of each distinct shingle in one block."""
    offsets, shingles = from_lists(sets["shingles"].combine_chunks())
    rows = (
        sets.select(["block", "group"])
        .take(parent_indices(offsets))
        .append_column("shingle", pa.array(shingles))
    )
    by_shingle = rows.group_by(["block", "shingle"], use_threads=False)
    return by_shingle.aggregate(
        [("group", "count"), ("group", "min"), ("group", "max")]
    )


def _index_rarest_shingles(
    sets: pa.Table, cross_group_shingles: pa.Table, percent: int
) -> pa.Table:
    """Index one block's ``sets`` by their rarest cross-group shingles, returning (row_key, cell, prefix, shared)."""
    cross_group_shingles = cross_group_shingles.sort_by(
        [("holders", "ascending"), ("shingle", "ascending")]
    )
    offsets, shingles = from_lists(sets["shingles"].combine_chunks())
    ranks = (
        pc.index_in(shingles, cross_group_shingles["shingle"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    docs = parent_indices(offsets)[ranks >= 0]
    ranks = ranks[ranks >= 0]
    ranks = ranks[np.lexsort((ranks, docs))]
    remaining = lengths_to_offsets(np.bincount(docs, minlength=len(sets)))[
        docs + 1
    ] - np.arange(len(docs))
    in_prefix = 100 * remaining >= percent * np.diff(offsets).astype(np.int64)[docs]
    postings = (
        cross_group_shingles.take(ranks[in_prefix])
        .append_column("row_key", sets["row_key"].take(docs[in_prefix]))
        .append_column("remaining", pa.array(remaining[in_prefix]))
        .group_by(["row_key", "cell"], use_threads=False)
        .aggregate([("shingle", "list"), ("remaining", "max")])
    )
    return postings.rename_columns(
        {"shingle_list": "prefix", "remaining_max": "shared"}
    )


def _regroup_by_rarest_shingles(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign the materialized ``docs`` to new cells, with ``shared`` as an upper bound on their overlap in each.

    Only shingles that occur in several groups can merge groups. With those sorted rarest first, two
    near-duplicates each have at least the threshold fraction of their shingles at or after their first
    common one. Only that prefix is indexed, with each shingle assigned to the cell of its lowest group id.
    A shingle is counted and looked up once per block, regardless of how many documents contain it.
    """
    num_blocks = docs.agg(_block_count(F.sum("n_shingles"))).first()[0]
    doc_blocks = docs.select(
        "row_key",
        "group",
        F.pmod(F.xxhash64("row_key"), F.lit(num_blocks)).alias("block"),
    )
    blocked_sets = materialize(
        join_lists(doc_blocks, sets.drop("signature"), "row_key", "inner")
    )
    counts_schema = (
        "block long, shingle long, group_count long, group_min long, group_max long"
    )
    shingle_counts = materialize(
        blocked_sets.groupBy("block").applyInArrow(
            _count_shingle_frequencies, counts_schema
        )
    )
    cross_group_shingles = materialize(
        shingle_counts.groupBy("shingle")
        .agg(
            F.sum("group_count").alias("holders"),
            F.min("group_min").alias("cell"),
            F.max("group_max").alias("last"),
        )
        .filter("cell < last")
        .drop("last")
    )
    block_lookups = shingle_counts.select("block", "shingle").join(
        cross_group_shingles.hint("shuffle_hash"), "shingle"
    )
    return (
        blocked_sets.groupBy("block")
        .cogroup(block_lookups.groupBy("block"))
        .applyInArrow(
            lambda block, lookup: _index_rarest_shingles(
                block, lookup, similarity.percent
            ),
            "row_key long, cell long, prefix array<long>, shared long",
        )
        .join(docs, "row_key")
    )


def _can_meet_threshold(
    shared: Column, n_shingles: Column, similarity: SimilarityConfig
) -> Column:
    """Check whether a member could match a document with ``n_shingles`` and an overlap of at most ``shared``."""
    max_overlap = F.least("shared", shared)
    return 100 * max_overlap >= similarity.percent * (
        F.col("n_shingles") + n_shingles - max_overlap
    )


def _filter_candidates(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Filter the materialized ``members`` to those that could have a near-duplicate in their cell.

    Each member is checked against its cell's best-case bounds: the smallest set size for each
    shared-shingle count, bucketed to within 1%.
    """
    cell_bounds = materialize(
        members.groupBy("cell", F.ceil(F.log1p("shared") * 100))
        .agg(F.expr("(max(shared) as shared, min(n_shingles) as n_shingles) as offer"))
        .groupBy("cell")
        .agg(F.collect_list("offer").alias("offers"))
    )
    can_match = F.exists(
        "offers",
        lambda bound: _can_meet_threshold(
            bound["shared"], bound["n_shingles"], similarity
        ),
    )
    return members.join(cell_bounds, "cell").filter(can_match).drop("offers")


def _tiles_between_blocks(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles pairing each block outside a cell's largest ``party`` with itself and every later block.

    A ``party`` is a set of members that need no comparison with each other, and the largest one's blocks
    are numbered last. Each group is a party. So are the members that cannot match a document of their
    own size (flagged ``aloof``), because the smaller of two near-duplicates is never among them.
    """
    members = members.withColumn(
        "aloof", ~_can_meet_threshold(F.col("shared"), F.col("n_shingles"), similarity)
    )
    memberships = members.withColumn(
        "party", F.expr("explode(if(aloof, array(group, null), array(group)))")
    )
    cells = materialize(
        memberships.groupBy("cell", "party")
        .agg(F.sum("load").alias("load"))
        .groupBy("cell")
        .agg(
            F.expr("max(struct(load, party)) as largest"),
            F.expr("sum(if(party is null, 0, load)) as total"),
        )
        .filter("total > largest.load")
        .select(
            "cell",
            F.col("largest.party").alias("largest"),
            _block_count(F.col("largest.load")).alias("inner_blocks"),
            _block_count(F.col("total") - F.col("largest.load")).alias("outer_blocks"),
        )
    )
    salt = F.lit(2)
    inner_block = F.col("outer_blocks") + _block(salt, "inner_blocks")
    return (
        members.join(cells, "cell")
        .withColumn("inside", F.expr("coalesce(group = largest, aloof)"))
        .withColumn(
            "block",
            F.when(F.col("inside"), inner_block).otherwise(
                _block(salt, "outer_blocks")
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.expr("sequence(0, outer_blocks + if(inside, 0, inner_blocks) - 1)")
            ),
        )
        .withColumn(
            "tile",
            F.expr("greatest(block, other) * outer_blocks + least(block, other)"),
        )
        .withColumns(
            {"left": F.expr("block <= other"), "right": F.expr("block >= other")}
        )
    )


def _find_duplicate_edges(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run the similarity join on each tile. A cell's tiles go to consecutive partitions to avoid skew."""
    tile_members = tiles.select(
        "cell", "tile", "left", "right", "row_key", "group", "prefix"
    )
    return materialize(
        map_groups(
            join_lists(tile_members, sets, "row_key", "inner"),
            ["cell", "tile"],
            F.shiftright("cell", 1) + F.col("tile"),
            partial(link_tile, similarity=similarity),
            "source long, destination long",
        )
    )


def _find_duplicate_groups(
    texts: DataFrame,
    representatives: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Return (id, group_id) for the representatives that have near-duplicates."""
    members = materialize(
        _build_cell_members(representatives, similarity, block_documents)
    )
    sets = materialize(
        map_texts(
            join_results(
                texts,
                materialize(members.select("row_key").distinct()),
                "row_key",
                "left_semi",
            ),
            partial(_compute_shingle_sets, similarity=similarity),
            "row_key long, signature array<short>, shingles array<long>",
        ).dropDuplicates(["row_key"])
    )
    cell_sizes = members.groupBy("cell").agg(
        F.count("*").alias("count"), _block_count(F.sum("load")).alias("blocks")
    )
    cells = materialize(cell_sizes.filter("count > 1").drop("count"))
    groups = materialize(
        connected_components(
            _find_duplicate_edges(
                _tiles_within_blocks(members, cells), sets, similarity
            )
        )
    )
    if cells.filter("blocks > 1").isEmpty():
        return groups

    large_cells = materialize(
        members.join(cells.filter("blocks > 1"), "cell", "left_semi")
        .join(groups.withColumnRenamed("id", "group"), "group", "left")
        .withColumn("group", F.coalesce("group_id", "group"))
    )
    mixed = materialize(
        large_cells.groupBy("cell")
        .agg(F.expr("min(group) < max(group) as mixed"))
        .filter("mixed")
    )
    if mixed.isEmpty():
        return groups
    pending = (
        large_cells.join(mixed, "cell", "left_semi")
        .select("row_key", "group", "n_shingles", "load")
        .distinct()
    )
    reindexed = materialize(
        _regroup_by_rarest_shingles(materialize(pending), sets, similarity)
    )
    edges = _find_duplicate_edges(
        _tiles_between_blocks(
            materialize(_filter_candidates(reindexed, similarity)), similarity
        ),
        sets,
        similarity,
    )
    return (
        groups
        if edges.isEmpty()
        else materialize(
            connected_components(edges.union(groups.filter("id != group_id")))
        )
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return map_texts(
        texts,
        partial(_sketch_batch, similarity=similarity),
        "row_key long, doc_id long, n_shingles long, fingerprint binary, signature array<long>",
    ).withColumn(
        "fingerprint",
        F.expr("if(n_shingles > 0 and doc_id is not null, fingerprint, null)"),
    )


def _assign_components(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Assign ``component_id`` and ``kept`` to the materialized ``sketches``, whose documents must be in ``texts``."""
    representatives = materialize(
        sketches.filter("fingerprint is not null")
        .groupBy("fingerprint")
        .agg(
            F.expr(
                "min(struct(doc_id as original, row_key, n_shingles, signature)) as first"
            )
        )
        .select("fingerprint", "first.*")
    )
    groups = _find_duplicate_groups(
        texts, representatives, similarity, block_documents
    ).withColumnRenamed("id", "original")
    components = materialize(
        representatives.join(groups, "original", "left").selectExpr(
            "fingerprint", "coalesce(group_id, original) as smallest"
        )
    )
    return sketches.join(components, "fingerprint", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, doc_id) as component_id",
        "(smallest = doc_id) is not false as kept",
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Clusters are the connected components of the near-duplicate graph. Each is identified by its smallest
    document id, and that document is kept. ASCII letters are compared case-insensitively, and the
    similarity threshold is inclusive. ``block_documents`` controls task size and never affects the result.

    Null texts and texts without words have no shingles and match nothing. Rows with a null id match
    nothing and are kept. Rows that share an id are all returned, and a near-duplicate of any of them
    may join their component. Empty input produces empty output. Long texts are not truncated.
    """
    texts = keyed_texts(docs)
    return _assign_components(
        texts,
        materialize(_compute_sketches(texts, similarity)),
        similarity,
        block_documents,
    )


def find_near_duplicates_among(
    docs: DataFrame, ids: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Run :func:`find_near_duplicates` on the documents whose ``doc_id`` is in ``ids``.

    ``ids`` must be materialized and distinct. The texts are prefiltered with an approximate bitmap
    filter to avoid a shuffle, and the exact semi-join is applied to their sketches.
    """
    texts = BitmapFilter(ids.selectExpr("doc_id as id")).sift(
        keyed_texts(docs), "doc_id"
    )
    sketches = materialize(
        join_results(_compute_sketches(texts, similarity), ids, "doc_id", "left_semi")
    )
    return _assign_components(texts, sketches, similarity, BLOCK_DOCUMENTS)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. An id is dropped only if none of its rows is kept.
    """
    by_id = (
        find_near_duplicates(docs, similarity)
        .filter("doc_id is not null")
        .groupBy("doc_id")
    )
    id_summary = by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    dropped_or_repeated_ids = materialize(id_summary.filter("not kept or rows > 1"))
    deduplicated = join_results(docs, dropped_or_repeated_ids, "doc_id", "left_anti")
    if not dropped_or_repeated_ids.filter("kept").isEmpty():
        repeated_id_docs = docs.join(
            dropped_or_repeated_ids.filter("kept"), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_id_docs.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select(*map(quoted, docs.columns))
