"""Word ids and n-gram shard assignment for the language model.

A word's *key* is 63 bits of its hash. Frequent words use their rank as their id, which is compact in
a shuffle, and all other words use their full key. This bounds the size of the lookup table that tasks need.

An n-gram is stored as its history, most recent word first, followed by the predicted word. It is
partitioned by that most recent word, its *pivot*, which co-locates it with its contexts and suffixes.
A pivot too frequent for one shard is *split* across several, salted by the preceding word. Each of its
bigrams then has a *home shard* among those, selected by the predicted word.
"""

from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)
from ticketloom.llm.mapped import map_arrays, write_arrays
from ticketloom.llm.parcels import unaligned_64bit_view
from ticketloom.llm.words import hash_words, mix64

# Padding id for history positions before the start of a text.
NO_WORD = 0
# Key of the end token, which also serves as the start token. Every other key is larger.
END_TOKEN_KEY = 2**32


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and token keys. A text's tokens are its ASCII-lowercased words, then the end token."""
    # Add a space before each text and after the last so that words from adjacent texts stay separate.
    text_offsets, content = from_binary(
        pc.binary_replace_slice(pc.ascii_lower(texts), 0, 0, " ")
    )
    content = np.pad(content, (0, 8), constant_values=32)
    is_space = (content == 32) | (content - 9 < 5)
    edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    offsets = np.searchsorted(starts, text_offsets)

    # A word of up to seven bytes fits in a uint64 along with its length, so bit mixing is enough to hash it.
    hashes = mix64(
        unaligned_64bit_view(content)[starts] << (64 - 8 * lengths).view(np.uint64)
        | lengths.view(np.uint64)
    )
    long_idx = np.flatnonzero(lengths > 7)
    hashes[long_idx] = hash_words(
        to_binary(np.append(edges, len(content)), content)
        .view(pa.string())
        .take(2 * long_idx)
    )
    keys = np.maximum((hashes >> 1).view(np.int64), END_TOKEN_KEY + 1)
    return offsets + np.arange(len(offsets)), np.insert(
        keys, offsets[1:], END_TOKEN_KEY
    )


@dataclass(frozen=True)
class Lexicon:
    """Lookup table of frequent words: sorted ``keys``, their 1-based ``ranks``, and ``counts`` indexed by rank.

    ``parts`` holds each rank's offsets into a sequence of partitions, assigned round-robin to the ``shards``.
    """

    keys: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    parts: np.ndarray
    shards: int

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        counts: np.ndarray,
        num_shards: int,
        tokens_per_partition: int,
    ) -> Self:
        """Rank words by frequency and split those that occur more than ``tokens_per_partition`` times."""
        by_count = np.lexsort([keys, -counts])
        keys = np.append(NO_WORD, keys[by_count])
        counts = np.append(0, counts[by_count])
        ranks = np.argsort(keys)
        partition_counts = np.clip(-(-counts // tokens_per_partition), 1, num_shards)
        return cls(
            keys[ranks],
            ranks.astype(np.int32),
            counts,
            lengths_to_offsets(partition_counts),
            num_shards,
        )

    def write(self, url: str) -> None:
        """Write the lexicon in the format read by :func:`open_lexicon`."""
        write_arrays(
            url,
            [self.keys, self.ranks, self.counts, self.parts, np.array([self.shards])],
        )

    @cached_property
    def _directory(self) -> tuple[int, np.ndarray]:
        """Prefix index: the shift that gives a key's prefix, and each prefix's lower-bound position in ``keys``."""
        shift = 62 - len(self.keys).bit_length()
        prefix_offsets = lengths_to_offsets(
            np.bincount(self.keys >> shift, minlength=2 ** (63 - shift))
        )
        return shift, np.minimum(prefix_offsets, len(self.keys) - 1).astype(np.int32)

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's id. Keys are uniformly distributed, so the prefix index leaves only a probe or two."""
        shift, prefix_offsets = self._directory
        positions = prefix_offsets.take(keys >> shift).astype(np.int64)
        candidates = self.keys.take(positions)
        pending = np.flatnonzero(candidates < keys)
        while len(pending := pending[positions[pending] + 1 < len(self.keys)]):
            positions[pending] += 1
            candidates[pending] = self.keys[positions[pending]]
            pending = pending[candidates[pending] < keys[pending]]
        return np.where(candidates == keys, self.ranks.take(positions), keys)

    def grams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text token offsets and a matrix with one n-gram column per token."""
        offsets, keys = token_keys(texts)
        ids = self.ids(keys)
        ngrams = np.empty((order, len(keys)), np.int64)
        for lag in range(1, order):
            ngrams[lag - 1] = np.roll(ids, lag)
            ngrams[
                lag - 1,
                concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag - 1)),
            ] = NO_WORD
        ngrams[-1] = ids
        return offsets, ngrams

    def is_ranked(self, ids: np.ndarray) -> np.ndarray:
        """Return whether each word has a rank and count in the lexicon."""
        return ids < len(self.counts)

    @property
    def split_words(self) -> np.ndarray:
        """Ids of the words split across shards. These are always the top ranks."""
        extra_partitions = self.parts[-1] - len(self.counts)
        return np.flatnonzero(np.diff(self.parts[: extra_partitions + 2]) > 1)

    def is_split(self, ids: np.ndarray) -> np.ndarray:
        """Return whether each pivot's n-grams span multiple shards."""
        return (ids != NO_WORD) & (ids <= len(self.split_words))

    def split_over(self, shard: int) -> np.ndarray:
        """Return the ids of the split words that have a partition in ``shard``."""
        words = self.split_words
        return words[
            (shard - self.parts[words]) % self.shards
            < self.parts[words + 1] - self.parts[words]
        ]

    def is_at_home(self, ngrams: np.ndarray) -> np.ndarray:
        """Return whether each n-gram's shard also serves the lookups for its pivot and final bigram."""
        return ~self.is_split(ngrams[0]) | (ngrams[1:-1] == NO_WORD).all(axis=0)

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        partitions = np.where(
            self.is_ranked(ngrams[0]),
            self.parts.take(ngrams[0], mode="clip"),
            ngrams[0],
        )
        split_idx = np.flatnonzero(self.is_split(ngrams[0]))
        pivots, previous, predicted = (
            ngrams[row].take(split_idx) for row in (0, 1, -1)
        )
        partitions[split_idx] += np.where(previous == NO_WORD, predicted, previous) % (
            self.parts[pivots + 1] - self.parts[pivots]
        )
        return partitions - partitions // self.shards * self.shards

    def with_pairs(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Append the final bigram of each n-gram failing :meth:`is_at_home`. Also return each column's source index."""
        remote_idx = np.flatnonzero(~self.is_at_home(ngrams))
        extended = np.concatenate([ngrams, ngrams.take(remote_idx, axis=1)], axis=1)
        extended[1:-1, ngrams.shape[1] :] = NO_WORD
        return extended, np.append(np.arange(ngrams.shape[1]), remote_idx)


@lru_cache(maxsize=1)
def open_lexicon(url: str) -> Lexicon:
    """Memory-map a stored lexicon."""
    *arrays, num_shards = map_arrays(url)
    return Lexicon(*arrays, int(num_shards[0]))
