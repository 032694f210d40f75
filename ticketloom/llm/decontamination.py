"""Detect benchmark contamination in documents using approximate string matching.

Texts are compared as sequences of terms: lowercased runs of letters and digits. An item matches when
a span of a document is within the item's maximum number of term insertions, deletions and substitutions.
With at most k edits, one of any k + 1 pieces of the item must match exactly, so looking up the pieces
finds every match. Myers' bit-parallel algorithm then computes the exact edit distance around each hit.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.arrays import concat_ranges
from ticketloom.llm.tasks import Columns, map_texts
from ticketloom.llm.texts import (
    join_results,
    keyed_texts,
    row_key,
    unique_column_name,
    sanitized_text,
)
from ticketloom.llm.words import RollingHash, EncodedWords
from ticketloom.session import materialize

# The benchmark is broadcast in blocks of about this much text. Each block requires one pass over the corpus.
BLOCK_BYTES = 16 * 2**20

# Shorter items, such as "All of the above", occur by chance and would cause false positives.
MIN_TERMS = 8

_FILTER_BITS = 24


def min_substring_distance(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and its earliest end offset.

    Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic
    programming" (1999). ``v_pos`` and ``v_neg`` hold the vertical deltas of one column of the DP matrix.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg, distance = mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((eq & v_pos) + v_pos) ^ v_pos | eq) & mask
        h_pos = v_neg | mask ^ (diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        if distance < best[0]:
            best = (distance, end)
        h_pos = h_pos << 1 & mask
        h_neg = h_neg << 1 & mask
        v_pos = h_neg | mask ^ (diag_zero | h_pos)
        v_neg = h_pos & diag_zero
    return best


@dataclass(frozen=True)
class PieceIndex:
    """An index of benchmark items: their terms, maximum edit distances and pieces sorted by hash."""

    item_ids: pa.Array
    item_bounds: np.ndarray
    terms: np.ndarray
    budgets: np.ndarray
    widths: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, error_percent: int) -> Self:
        """Build the index by splitting each item into ``max_edits + 1`` pieces of near-equal length."""
        words = EncodedWords.terms_of(items["text"].combine_chunks())
        lengths = words.counts
        max_edits = lengths * error_percent // 100
        piece_counts = np.minimum(max_edits + 1, lengths)
        item_indices = np.repeat(np.arange(len(items)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        offsets, ends = (
            boundary * lengths[item_indices] // piece_counts[item_indices]
            for boundary in (piece_indices, piece_indices + 1)
        )
        hashes = RollingHash(words).of(
            words.bounds[item_indices] + offsets, ends - offsets
        )
        order = np.argsort(hashes)
        return cls(
            item_ids=items["item_id"].combine_chunks(),
            item_bounds=words.bounds,
            terms=words.distinct_hashes[words.codes],
            budgets=max_edits,
            widths=np.unique(ends - offsets),
            hashes=hashes[order],
            items=item_indices[order],
            offsets=offsets[order],
        )

    def pattern(self, item_idx: int) -> list[int]:
        """Return the term hashes of one item."""
        return self.terms[
            self.item_bounds[item_idx] : self.item_bounds[item_idx + 1]
        ].tolist()

    def hits(self, words: EncodedWords) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, item index, sorted candidate starts) for each text and item with a matching piece."""
        mask = 2**_FILTER_BITS - 1
        hash_filter = np.zeros(mask + 1, bool)
        hash_filter[self.hashes & mask] = True
        rolling_hash, piece_hits = RollingHash(words), []
        for width in self.widths:
            text_indices, starts = words.windows(width)
            hashes = rolling_hash.of(starts, width)
            candidates = np.flatnonzero(hash_filter[hashes & mask])
            lo, hi = (
                np.searchsorted(self.hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            piece_hits += np.column_stack(
                [text_indices[candidates], lo, hi, starts[candidates]]
            )[lo < hi].tolist()
        # A piece can occur in many items and at many positions in a text, so combine hits one item at a time.
        for text_idx, text_hits in groupby(sorted(piece_hits), itemgetter(0)):
            hits_by_item: dict[int, list[tuple[np.ndarray, int]]] = {}
            for (lo, hi), windows in groupby(text_hits, itemgetter(1, 2)):
                starts = np.array([window[3] for window in windows])
                for piece_idx in range(lo, hi):
                    hits_by_item.setdefault(self.items[piece_idx], []).append(
                        (starts, self.offsets[piece_idx])
                    )
            for item_idx, item_hits in hits_by_item.items():
                yield text_idx, item_idx, np.unique(
                    np.concatenate([starts - offset for starts, offset in item_hits])
                )


def _find_best_match(
    pattern: list[int], terms: np.ndarray, candidate_starts: np.ndarray, max_edits: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the earliest best match near ``candidate_starts``, or None if over ``max_edits``."""
    max_length, matches = len(pattern) + max_edits, []
    for cluster in np.split(
        candidate_starts,
        np.flatnonzero(np.diff(candidate_starts) > max_length + max_edits) + 1,
    ):
        window_start = max(cluster[0] - max_edits, 0)
        distance, end = min_substring_distance(
            pattern, terms[window_start : cluster[-1] + max_length].tolist()
        )
        matches.append((distance, window_start + end))
    distance, end = min(matches)
    if distance > max_edits:
        return None
    _, length = min_substring_distance(
        pattern[::-1], terms[max(end - max_length, 0) : end].tolist()[::-1]
    )
    return distance, end - length, end


def _match_batch(
    docs: pa.RecordBatch, shared_index: Broadcast, min_terms: int
) -> Columns:
    index = shared_index.value
    words = EncodedWords.terms_of(docs["text"])
    terms = words.distinct_hashes[words.codes]
    matches = []
    for text_idx, item_idx, candidate_starts in index.hits(words):
        start, end = words.bounds[text_idx : text_idx + 2]
        pattern = index.pattern(item_idx)
        doc_terms = terms[start:end]
        if len(pattern) < min_terms and (
            len(doc_terms) != len(pattern) or doc_terms.tolist() != pattern
        ):
            continue
        if match := _find_best_match(
            pattern, doc_terms, candidate_starts - start, index.budgets[item_idx]
        ):
            matches.append((text_idx, item_idx, *match))
    text_indices, item_indices, distances, starts, ends = (
        np.array(matches, np.int64).reshape(-1, 5).T
    )
    key_columns = docs.select(["row_key", "doc_id"]).take(text_indices).to_pydict()
    return key_columns | {
        "item_id": index.item_ids.take(item_indices),
        "distance": distances,
        "start": starts,
        "end": ends,
    }


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int,
    block_bytes: int,
    min_terms: int,
) -> DataFrame:
    """Return materialized matches as rows of (row_key, doc_id, item_id, distance, start, end)."""
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_matches = []
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            PieceIndex.of(block_items, error_percent)
        )
        matches = map_texts(
            keyed_texts(docs),
            partial(_match_batch, shared_index=index, min_terms=min_terms),
            "row_key long, doc_id long, item_id long, distance long, start long, end long",
        )
        block_matches.append(materialize(matches))
        index.destroy()
    return reduce(DataFrame.unionByName, block_matches)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = BLOCK_BYTES,
    min_terms: int = MIN_TERMS,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its ``matches`` sorted by item id.

    ``benchmark`` has an integer ``item_id`` and a ``text``. An item's maximum edit distance is
    ``error_percent`` of its term count, rounded down. Each match has the item id, the distance and the
    term range [``start``, ``end``); ties go to the span that ends first. Items shorter than ``min_terms``
    can occur by chance in longer texts, so they match only documents with exactly the same terms.

    Null texts and texts without terms never match, in either input. Duplicate items count once and
    duplicate documents are preserved. Ids may be null, and either table may be empty. Runtime is
    linear in text length, since edit distance is computed only around hits.
    """
    match = F.struct("item_id", "distance", "start", "end")
    grouped = _find_matches(
        docs, benchmark, error_percent, block_bytes, min_terms
    ).groupBy("row_key")
    matches_by_row = materialize(
        grouped.agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )
    return (
        keyed_texts(docs)
        .join(matches_by_row, "row_key", "left")
        .select(
            "doc_id",
            F.isnotnull("matches").alias("contaminated"),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = BLOCK_BYTES,
    min_terms: int = MIN_TERMS,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    join_key = unique_column_name(docs, "row_key")
    contaminated_keys = _find_matches(
        docs, benchmark, error_percent, block_bytes, min_terms
    ).select(F.col("row_key").alias(join_key))
    return join_results(
        docs.withColumn(join_key, row_key()),
        materialize(contaminated_keys.distinct()),
        join_key,
        "left_anti",
    ).drop(join_key)
