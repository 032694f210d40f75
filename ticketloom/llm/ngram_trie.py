"""An n-gram language model shard, stored as a trie of Elias-Fano levels in a file that tasks memory-map.

*Contexts* are read backwards from the word before the predicted one, so each extends a shorter one.
Each context has its *successors* as children. Successors of a single-word context are labelled by word id.
Those of a longer context are labelled by their rank among the shorter context's successors, a much smaller number.
The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple, Self

import numpy as np

from ticketloom.llm.arrays import lengths_to_offsets
from ticketloom.llm.elias_fano import EliasFano, PackedIntegers
from ticketloom.llm.mapped import map_arrays, write_arrays
from ticketloom.llm.parcels import sort_with_indices

MISSING = -1


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique elements and inverse indices of ``values``, which must be sorted."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values.compress(is_first), np.cumsum(is_first) - 1


class Edges(NamedTuple):
    """Sorted, distinct (parent, label) pairs. ``places`` maps each input pair to its index among them."""

    parents: np.ndarray
    labels: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, parents: np.ndarray, labels: np.ndarray) -> Self:
        """Sort and deduplicate the pairs. Parents and labels are local to a shard, so each fits in 31 bits."""
        label_bits = int(labels.max(initial=0)).bit_length()
        pairs, order = sort_with_indices(parents << label_bits | labels)
        pairs, sorted_inverse = _unique_with_inverse(pairs)
        inverse = np.empty_like(order)
        inverse[order] = sorted_inverse
        return cls(pairs >> label_bits, pairs & (2**label_bits - 1), inverse)


@dataclass(frozen=True)
class TrieLevel:
    """The child nodes of another trie level, sorted by parent and then by label.

    ``pointers`` holds the start offset of each parent's children. ``labels`` are shifted by the value
    preceding their parent's range, which makes the whole level monotonic. ``scores`` are quantised
    logarithms, stored as offsets from ``lowest``.
    """

    pointers: EliasFano
    labels: EliasFano
    scores: PackedIntegers
    lowest: int

    @classmethod
    def of(cls, edges: Edges, scores: np.ndarray, parent_count: int) -> Self:
        """Encode ``edges`` and their corresponding ``scores``."""
        pointers = lengths_to_offsets(
            np.bincount(edges.parents, minlength=parent_count)
        )
        deltas = edges.labels + 1
        max_deltas = np.where(
            np.diff(pointers) > 0, np.append(0, deltas)[pointers[1:]], 0
        )
        min_score = int(scores.min(initial=0))
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(
                np.append(0, deltas + lengths_to_offsets(max_deltas)[edges.parents])
            ),
            PackedIntegers.of(
                scores - min_score, int(scores.max(initial=0) - min_score).bit_length()
            ),
            min_score,
        )

    def __len__(self) -> int:
        return len(self.labels) - 1

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up the node index, sibling rank and score for each (parent, label) pair.

        The result is (MISSING, MISSING, 0) if there is no such child, or if the parent or label is MISSING.
        """
        edges = Edges.of(parents - MISSING, labels - MISSING)
        valid = np.flatnonzero((edges.parents > 0) & (edges.labels > 0))
        unique_parents, inverse = _unique_with_inverse(
            edges.parents.take(valid) + MISSING
        )
        starts, ends = self.pointers[np.stack([unique_parents, unique_parents + 1])]
        positions, is_equal = self.labels.successor(
            self.labels[starts].take(inverse) + edges.labels.take(valid)
        )

        found = np.flatnonzero(is_equal & (positions <= ends.take(inverse)))
        edge = valid.take(found)
        node = positions.take(found) - 1
        nodes, ranks, scores = (
            np.full(len(edges.labels), fill_value)
            for fill_value in (MISSING, MISSING, 0)
        )
        nodes[edge], ranks[edge], scores[edge] = (
            node,
            node - starts[inverse[found]],
            self.scores[node] + self.lowest,
        )
        return (
            nodes.take(edges.places),
            ranks.take(edges.places),
            scores.take(edges.places),
        )

    def arrays(self) -> list[np.ndarray]:
        """Return the backing arrays in the order that :meth:`restore` expects."""
        return [
            *self.pointers.arrays(),
            *self.labels.arrays(),
            *self.scores.arrays(),
            np.array([self.lowest]),
        ]

    @classmethod
    def restore(cls, arrays: Iterator[np.ndarray]) -> Self:
        """Rebuild a level from the next items of ``arrays``, without copying them."""
        pointers = EliasFano.restore(arrays)
        labels = EliasFano.restore(arrays)
        return cls(
            pointers, labels, PackedIntegers.restore(arrays), int(next(arrays)[0])
        )


@dataclass(frozen=True)
class Alphabet:
    """Maps word ids to shard-local labels. Ids below ``dense`` are unchanged, and ``sparse`` ids follow in order."""

    dense: int
    sparse: EliasFano

    @classmethod
    def of(cls, id_arrays: Sequence[np.ndarray], dense: int) -> Self:
        """Build an alphabet from several arrays of word ids."""
        sparse = np.sort(np.concatenate([ids[ids >= dense] for ids in id_arrays]))
        return cls(dense, EliasFano.of(sparse[np.diff(sparse, prepend=MISSING) != 0]))

    def labels(self, ids: np.ndarray) -> np.ndarray:
        """Return the label of each id, or MISSING if it is not in the alphabet."""
        labels = ids.copy()
        sparse_indices = np.flatnonzero(ids >= self.dense)
        positions, is_equal = self.sparse.successor(ids[sparse_indices])
        labels[sparse_indices] = np.where(is_equal, self.dense + positions, MISSING)
        return labels


@dataclass(frozen=True)
class TrieShard:
    """The ``contexts`` and ``successors`` levels for each context length, plus cumulative unigram ``counts``."""

    alphabet: Alphabet
    counts: EliasFano
    contexts: list[TrieLevel]
    successors: list[TrieLevel]

    def score(
        self, history: Sequence[np.ndarray], words: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each preceding word's unigram count, and the backoff plus successor score for each context length."""
        nodes = np.zeros_like(words)
        ranks = self.alphabet.labels(words)
        counts = None
        scores = []
        for contexts, successors, ids in zip(
            self.contexts, self.successors, history, strict=True
        ):
            nodes, _, backoffs = contexts.find(nodes, self.alphabet.labels(ids))
            _, ranks, successor_scores = successors.find(nodes, ranks)
            scores.append(backoffs + successor_scores)
            if counts is None:
                found_nodes = np.flatnonzero(np.bincount(nodes + 1)[1:])
                counts = np.zeros(len(contexts) + 1, np.int64)
                counts[found_nodes] = (
                    self.counts[found_nodes + 1] - self.counts[found_nodes]
                )
                counts = counts.take(nodes)
        return counts, scores

    def write(self, url: str) -> None:
        """Write the shard to ``url`` in the format that :func:`open_shard` reads."""
        parts = (self.alphabet.sparse, self.counts, *self.contexts, *self.successors)
        header = np.array([self.alphabet.dense, len(self.contexts)])
        write_arrays(
            url, [header, *(array for part in parts for array in part.arrays())]
        )


@lru_cache(maxsize=2)
def open_shard(url: str) -> TrieShard:
    """Memory-map the shard stored at ``url``."""
    arrays = map_arrays(url)
    dense, depth = next(arrays).tolist()
    alphabet = Alphabet(dense, EliasFano.restore(arrays))
    counts = EliasFano.restore(arrays)
    return TrieShard(
        alphabet,
        counts,
        *([TrieLevel.restore(arrays) for _ in range(depth)] for _ in range(2))
    )
