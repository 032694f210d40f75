"""Compressed integer sequences with vectorized random access.

Each is backed by a few flat arrays, so it can be queried from a memory-mapped file without decoding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from ticketloom.llm.arrays import lengths_to_offsets

# A value of up to this many bits fits in eight consecutive bytes at any bit offset.
MAX_WIDTH = 56

_BYTE_LSB_MASK = 0x0101010101010101
_BYTE_MSB_MASK = np.uint64(_BYTE_LSB_MASK << 7)
# Lookup table: entry 8 * byte + n is the position of the byte's n-th set bit.
_SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).ravel()


@dataclass(frozen=True)
class PackedIntegers:
    """Integers in [0, 2**``width``), bit-packed into 64-bit words. The width is at most MAX_WIDTH."""

    width: int
    words: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> Self:
        """Pack ``values``, each of which must fit in ``width`` bits."""
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        if width:
            bit_offsets = np.arange(0, len(values) * width, width)
            values = values.astype(np.uint64)
            word_indices = bit_offsets >> 6
            shifts = (bit_offsets & 63).view(np.uint64)
            np.add.at(words, word_indices, values << shifts)
            np.add.at(words[1:], word_indices, values >> (64 - shifts))
        return cls(width, words)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        if not self.width:
            return bit_offsets
        values = np.ndarray(self.words.nbytes - 7, "<i8", self.words, strides=1)[
            bit_offsets >> 3
        ]
        bit_offsets &= 7
        values >>= bit_offsets
        values &= 2**self.width - 1
        return values

    def arrays(self) -> list[np.ndarray]:
        """Return the arrays that :meth:`restore` needs to rebuild the sequence."""
        return [np.array([self.width]), self.words]

    @classmethod
    def restore(cls, arrays: Iterator[np.ndarray]) -> Self:
        """Rebuild the sequence from the next items of ``arrays``, without copying."""
        return cls(int(next(arrays)[0]), next(arrays))


def _nth_set_bit(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based rank in each word.

    One multiplication computes the cumulative popcount per byte, and one subtraction compares
    all counts with the rank (Vigna, "Broadword Implementation of Rank/Select Queries", 2008).
    """
    ranks = ranks.view(np.uint64)
    cumulative_counts = (
        np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
    )
    is_before_target = (
        (ranks * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - cumulative_counts
    ) & _BYTE_MSB_MASK
    shifts = (is_before_target >> 4) * _BYTE_LSB_MASK >> 56
    byte = words >> shifts & 255
    rank_in_byte = ranks - (cumulative_counts << 8 >> shifts & 255)
    return (
        shifts.view(np.int64)
        + _SELECT_IN_BYTE[(byte << 3 | rank_in_byte).view(np.int64)]
    )


@dataclass(frozen=True)
class EliasFano:
    """Elias-Fano encoding of n sorted integers below u, in about log2(u / n) + 2 bits each.

    The low bits are bit-packed. The high bits are unary-coded: a zero for each possible high part,
    followed by a one for each value that has it. The rank directories count the ones and zeros
    before each word of that bit vector, and take about 2 more bits per value.
    """

    low: PackedIntegers
    high: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode ``values``, which must be non-negative and non-decreasing."""
        max_value = int(values.max(initial=0))
        width = min((max_value // max(len(values), 1) >> 1).bit_length(), MAX_WIDTH)
        bits = np.zeros((len(values) + (max_value >> width) + 66) // 64 * 64, bool)
        bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones_before, zeros_before = (
            lengths_to_offsets(np.bitwise_count(words)).astype(np.uint32)
            for words in (high, ~high)
        )
        return cls(
            PackedIntegers.of(values & (2**width - 1), width),
            high,
            ones_before,
            zeros_before,
        )

    def __len__(self) -> int:
        return int(self.ones_before[-1])

    def _others_before(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Count the opposite bits before the ``bit`` of each rank, i.e. ``select(rank) - rank``.

        When there are more ranks than words in the bit vector, a full scan is faster than directory lookups.
        """
        if ranks.size > len(self.high):
            bits = np.unpackbits(
                (self.high if bit else ~self.high).view(np.uint8), bitorder="little"
            )
            return np.flatnonzero(bits.view(bool)).take(ranks) - ranks
        directory = self.ones_before if bit else self.zeros_before
        word_indices = np.searchsorted(directory, ranks.astype(np.uint32), "right") - 1
        return (
            word_indices * 64
            + _nth_set_bit(
                self.high[word_indices] if bit else ~self.high[word_indices],
                ranks - directory[word_indices],
            )
            - ranks
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._others_before(indices, 1) - 1) << self.low.width | self.low[
            indices
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (the length if none) and an exact-match mask."""
        high = np.minimum(targets >> self.low.width, int(self.zeros_before[-1]) - 2)
        indices, ends = self._others_before(np.stack([high, high + 1]), 0)
        low = targets & (2**self.low.width - 1)

        # Binary search among values with the same high part. Queries that need the most steps are sorted first.
        steps = np.frexp((ends - indices).astype(np.float32))[1].astype(np.uint8)
        order = np.argsort(~steps, kind="stable")[: np.count_nonzero(steps)]
        lower_bounds = indices.take(order)
        upper_bounds = ends.take(order) - 1
        target_low_bits = low.take(order)
        for step, num_active in reversed(
            list(enumerate(len(steps) - np.cumsum(np.bincount(steps))[:-1]))
        ):
            probes = np.minimum(
                lower_bounds[:num_active] + (2**step - 1), upper_bounds[:num_active]
            )
            lower_bounds[:num_active] += (
                self.low[probes] < target_low_bits[:num_active]
            ) * (probes + 1 - lower_bounds[:num_active])
        indices[order] = lower_bounds
        return indices, (indices < ends) & (self.low[indices] == low) & (
            high == targets >> self.low.width
        )

    def arrays(self) -> list[np.ndarray]:
        """Return the arrays that :meth:`restore` needs to rebuild the sequence."""
        return [*self.low.arrays(), self.high, self.ones_before, self.zeros_before]

    @classmethod
    def restore(cls, arrays: Iterator[np.ndarray]) -> Self:
        """Rebuild the sequence from the next items of ``arrays``, without copying."""
        return cls(
            PackedIntegers.restore(arrays), next(arrays), next(arrays), next(arrays)
        )
