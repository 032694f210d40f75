"""Shingling, MinHash signatures, and the inverted-index similarity join that a task runs on one tile of documents."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    parent_indices,
    concat_ranges,
    take_lists,
)
from ticketloom.llm.words import RollingHash, EncodedWords


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents are near-duplicates if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` percent. ``coordinates`` is the MinHash signature length. ``miss_chance``
    bounds the false-negative probability for a pair exactly at the threshold; that probability drops
    sharply for more similar pairs.
    """

    width: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_chance: float = 1e-6

    @cached_property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for a pair to be compared exactly."""
        p, n = self.percent / 100, self.coordinates
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf)), 1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted hashes of each text's distinct shingles.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    shingles = RollingHash(words).of(
        concat_ranges(words.bounds[:-1], n_shingles), np.repeat(widths, n_shingles)
    )
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return lengths_to_offsets(is_first[:-1])[offsets], shingles[is_first[:-1]]


def compute_signatures(
    offsets: np.ndarray, shingles: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute each set's MinHash signature: its minimum under each permutation, or zeros if the set is empty.

    Multiplying by an odd number permutes the 64-bit hashes. The full width is needed because narrower
    values would collide between unrelated documents in a corpus of billions.
    """
    multipliers = np.random.PCG64(0).random_raw(num_permutations).view(np.int64) | 1
    nonempty = np.flatnonzero(np.diff(offsets))
    minima = np.zeros((len(offsets) - 1, num_permutations), np.int64)
    permuted = np.empty_like(shingles)
    for i, multiplier in enumerate(multipliers):
        minima[nonempty, i] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), offsets[nonempty]
        )
    return minima


def link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return (source, destination) edges merging each ``left`` row's ``group`` with its ``right`` near-duplicates.

    Each probe document merges only the posting lists in its ``prefix``, which are its shortest. Long
    lists are skipped, and collisions with the resulting candidates are counted from the signatures.
    Documents already in the probe's group are also skipped, so duplicates cost one comparison per
    document instead of one per pair, and there are never more edges than groups.
    """
    initial_groups = tile["group"].to_numpy()
    groups = initial_groups.copy()
    is_pending = tile["right"].to_numpy().copy()
    signatures = from_lists(tile["signature"])[1].reshape(len(tile), -1)
    prefix_offsets, postings = from_lists(tile["prefix"])
    _, list_ids = np.unique(postings, return_inverse=True)
    list_offsets = lengths_to_offsets(np.bincount(list_ids))
    rows = parent_indices(prefix_offsets)[np.argsort(list_ids)]
    set_offsets, hashes = from_lists(tile["shingles"])
    shingles = pa.array(hashes).dictionary_encode().indices.to_numpy()
    sizes = np.diff(set_offsets)
    in_probe = np.zeros(len(shingles), bool)

    for probe in np.flatnonzero(tile["left"].to_numpy()):
        is_pending[probe] = False
        is_eligible = is_pending & (groups != groups[probe])
        if not is_eligible.any():
            continue
        _, hits = take_lists(
            list_offsets,
            rows,
            list_ids[prefix_offsets[probe] : prefix_offsets[probe + 1]],
        )
        candidates = np.flatnonzero(
            is_eligible & (np.bincount(hits, minlength=len(tile)) > 0)
        )
        candidates = candidates[
            (signatures[candidates] == signatures[probe]).sum(axis=1)
            >= similarity.min_collisions
        ]

        probe_shingles = shingles[set_offsets[probe] : set_offsets[probe + 1]]
        candidate_offsets, candidate_shingles = take_lists(
            set_offsets, shingles, candidates
        )
        in_probe[probe_shingles] = True
        overlap = np.add.reduceat(
            in_probe[candidate_shingles], candidate_offsets[:-1], dtype=np.int64
        )
        in_probe[probe_shingles] = False
        matches = candidates[
            100 * overlap
            >= similarity.percent * (sizes[probe] + sizes[candidates] - overlap)
        ]
        if len(matches):
            groups_to_merge = np.append(groups[matches], groups[probe])
            groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()

    edges = np.unique(
        np.column_stack([initial_groups, groups])[initial_groups != groups], axis=0
    )
    return pa.table({"source": edges[:, 0], "destination": edges[:, 1]})
