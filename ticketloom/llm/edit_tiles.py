"""Find word pairs at edit distance 1 by comparing padded code point matrices in dense tiles.

Two distinct words are one insertion, deletion or substitution apart if and only if the lengths of their
common prefix and common suffix sum to at least the length of the longer word minus one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_WORDS = 16
# Approximate number of code point comparisons per batch of tiles.
_COMPARISON_BATCH_SIZE = 2**22
# Padding never equals a code point. The two end sentinels differ, so every comparison ends in a mismatch.
_PADDING, _LEFT_END, _RIGHT_END = -1, -2, -3


def _pad_code_points(
    words: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward and reversed code point matrices with one row per word, padded to ``width`` + 1."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    code_points = np.frombuffer("".join(words.to_numpy()).encode("utf-32-le"), "<i4")
    rows = np.repeat(np.arange(len(words)), lengths)
    columns = concat_ranges(np.zeros_like(lengths), lengths)
    forward, backward = np.full((2, len(words), width + 1), _PADDING, np.int32)
    forward[rows, columns] = backward[rows, lengths[rows] - 1 - columns] = code_points
    return forward, backward


def _common_prefix_lengths(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of every word pair across each tile's ``left`` and ``right`` blocks."""
    left_words = matrix[left]
    right_words = matrix[right]
    left_words[..., -1], right_words[..., -1] = _LEFT_END, _RIGHT_END
    return (left_words[:, :, None] != right_words[:, None]).argmax(axis=-1)


def _iter_tile_batches(
    offsets: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of tiles as (left block rows, right block rows, cell end offsets).

    A tile pairs a block with itself or a later block in the same cell. A small cell is a single block
    rounded up to the next power of two, so it can be batched with cells of similar size.
    """
    cell_sizes = np.diff(offsets)
    max_block_size = int(
        np.clip(np.sqrt(_COMPARISON_BATCH_SIZE / width), 1, BLOCK_WORDS)
    )
    block_sizes = np.minimum(
        2 ** np.ceil(np.log2(cell_sizes)).astype(np.int64), max_block_size
    )
    for block_size in np.unique(block_sizes[cell_sizes > 1]):
        cells = np.flatnonzero((block_sizes == block_size) & (cell_sizes > 1))
        block_counts = -(-cell_sizes[cells] // block_size)
        block_indices = concat_ranges(np.zeros_like(block_counts), block_counts)
        tile_counts = np.repeat(block_counts, block_counts) - block_indices
        tile_cells = np.repeat(np.repeat(cells, block_counts), tile_counts)
        left_starts, right_starts = (
            offsets[tile_cells] + indices * block_size
            for indices in (
                np.repeat(block_indices, tile_counts),
                concat_ranges(block_indices, tile_counts),
            )
        )
        batch_size = max(_COMPARISON_BATCH_SIZE // (block_size * block_size * width), 1)
        for start in range(0, len(tile_cells), batch_size):
            batch = slice(start, start + batch_size)
            yield left_starts[batch, None] + np.arange(block_size), right_starts[
                batch, None
            ] + np.arange(block_size), offsets[tile_cells[batch] + 1]


def _find_similar_pairs(
    postings: pa.Table, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of word pairs at edit distance 1. All cells must have the same ``max_length``.

    A pair may share several cells, but is emitted only for the one whose window contains its first mismatch.
    """
    forward, backward = _pad_code_points(postings["word"], max_length)
    is_max_length = forward[:, max_length - 1] != _PADDING
    window_ends = postings["end"].to_numpy()
    for left, right, cell_ends in _iter_tile_batches(
        lengths_to_offsets(np.unique(postings["cell"], return_counts=True)[1]),
        max_length + 1,
    ):
        clipped_rows = [
            np.minimum(rows, cell_ends[:, None] - 1) for rows in (left, right)
        ]
        prefix_lengths = _common_prefix_lengths(forward, *clipped_rows)
        suffix_lengths = _common_prefix_lengths(backward, *clipped_rows)
        tile, row, column = matches = np.nonzero(
            prefix_lengths + suffix_lengths >= max_length - 1
        )
        left_rows = left[tile, row]
        right_rows = right[tile, column]
        is_valid = (left_rows < right_rows) & (right_rows < cell_ends[tile])
        left_rows = left_rows[is_valid]
        right_rows = right_rows[is_valid]
        first_mismatch = prefix_lengths[matches][is_valid]
        belongs_to_cell = (first_mismatch < window_ends[left_rows]) & (
            is_max_length[left_rows] | is_max_length[right_rows]
        )
        yield left_rows[belongs_to_cell], right_rows[belongs_to_cell]


def near_in_cells(postings: pa.Table) -> pa.Table:
    """Return (word, n_near, near, near_n): each word's neighbor count and most frequent neighbor per cell.

    ``postings`` has one row per ``word`` and ``cell``, with the word's frequency ``n``, the cell's maximum
    word length ``longer`` and the ``end`` of its window. Pairs are counted without being materialized.
    """
    sort_keys = [
        ("longer", "ascending"),
        ("cell", "ascending"),
        ("n", "descending"),
        ("word", "ascending"),
    ]
    postings = postings.sort_by(sort_keys)
    neighbor_counts = np.zeros(len(postings), np.int64)
    top_neighbor_rows = np.full(len(postings), len(postings))
    lengths, sizes = np.unique(postings["longer"], return_counts=True)
    for max_length, start, size in zip(
        lengths.tolist(), lengths_to_offsets(sizes), sizes
    ):
        for left_rows, right_rows in _find_similar_pairs(
            postings.slice(start, size), max_length
        ):
            rows = start + np.concatenate([left_rows, right_rows])
            neighbor_rows = start + np.concatenate([right_rows, left_rows])
            np.add.at(neighbor_counts, rows, 1)
            np.minimum.at(top_neighbor_rows, rows, neighbor_rows)
    matched_rows = np.flatnonzero(neighbor_counts)
    words = postings["word"].take(matched_rows)
    top_neighbors = postings.take(top_neighbor_rows[matched_rows])
    return pa.table(
        {
            "word": words,
            "n_near": neighbor_counts[matched_rows],
            "near": top_neighbors["word"],
            "near_n": top_neighbors["n"],
        }
    )
