"""Dictionary-encoded tokenization of text batches, and rolling hashes over word n-grams."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.arrays import lengths_to_offsets, concat_ranges, take_lists

_NON_TERM_CHARS = r"[^\pL\pM\pN]+"
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values in place, so each output bit depends on every input bit."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return the per-text offsets and the flattened words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(tokens), 0)
    return lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        token_lists.offsets.to_numpy()
    ], tokens.filter(is_word)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, vectorized over 8-byte blocks."""
    if not len(words):
        return np.empty(0, np.uint64)
    words = words.cast(pa.string())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset).astype(
        np.int64
    )
    lengths = np.diff(offsets)
    block_counts = (lengths + 7) >> 3
    block_offsets = lengths_to_offsets(block_counts)
    block_indices = concat_ranges(np.zeros_like(block_counts), block_counts)
    unaligned_view = np.ndarray(
        data.size, "<u8", data.to_pybytes() + bytes(7), strides=1
    )
    blocks = unaligned_view[np.repeat(offsets[:-1], block_counts) + 8 * block_indices]
    # Shift out the bytes in each word's last block that belong to the next word.
    blocks[block_offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    blocks += (block_indices + 1).view(np.uint64) * _GOLDEN_RATIO
    return mix64(
        np.diff(np.cumsum(mix64(blocks))[block_offsets[1:] - 1], prepend=np.uint64(0))
        + lengths.view(np.uint64)
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded texts. The words of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    bounds: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace without normalization."""
        offsets, words = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(offsets, encoded.indices.to_numpy(), encoded.dictionary)

    @classmethod
    def terms_of(cls, texts: pa.Array) -> Self:
        """Tokenize into lowercase alphanumeric terms. In scripts without spaces, each character is a term."""
        words = cls.of(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), _NON_TERM_CHARS, " "
        )
        terms = cls.of(
            pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
        )
        return cls(*words.expand(terms.bounds, terms.codes), terms.distinct)

    def expand(
        self, offsets: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given a list per distinct word, return the offsets and values of each text's concatenated lists."""
        word_offsets, expanded = take_lists(offsets, values, self.codes)
        return word_offsets[self.bounds], expanded

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """The 64-bit hash of each distinct word, stable across batches."""
        return hash_words(self.distinct)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of each sliding window of ``width`` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )


class RollingHash:
    """Rabin-Karp hash of word n-grams: a polynomial in ``base`` over the word hashes, modulo 2**64.

    Each hash is the difference of two prefix sums, rescaled using the modular inverse of ``base``,
    so an n-gram of any length is hashed in constant time. ``base`` must be odd.
    """

    def __init__(self, words: EncodedWords, base: int = _GOLDEN_RATIO):
        num_words = len(words.codes)
        powers = np.cumprod(np.full(num_words, base, np.uint64))
        self._inverses = np.cumprod(np.full(num_words, pow(base, -1, 2**64), np.uint64))
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(words.distinct_hashes[words.codes] * powers, out=self._sums[1:])

    def of(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return the n-gram hashes as int64, mixed so that every bit depends on every word."""
        return mix64(
            (self._sums[starts + widths] - self._sums[starts]) * self._inverses[starts]
        ).view(np.int64)
