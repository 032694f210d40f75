"""Byte-pair encoding (BPE) merges on contiguous rank arrays, vectorized across words.

Each word is a row of parts, one per current token. A parallel row of ranks holds, for each part,
the rank of the merge that would join it with the next. Each step finds the leftmost minimum rank,
merges that pair and recomputes the two adjacent ranks.
"""

import heapq

import numpy as np

from ticketloom.llm.arrays import lengths_to_offsets, concat_ranges

# Scanning takes quadratic time, so words with more parts than this use a heap. The resulting merges are identical.
SHORT_WORD_LIMIT = 128


class MergeTable:
    """A vocabulary's BPE merge rules, given in rank order as rows of (left id, right id, merged id)."""

    def __init__(self, rules: np.ndarray):
        pairs = rules[:, 0] << 32 | rules[:, 1]
        self._rank_of = dict(zip(pairs.tolist(), range(len(rules))))
        self._merged = rules[:, 2]
        self._no_rank = len(rules)
        sorted_pairs = sorted(self._rank_of)
        self._pairs = np.array([*sorted_pairs, np.iinfo(np.int64).max])
        self._ranks = np.array(
            [*map(self._rank_of.get, sorted_pairs), self._no_rank], np.int32
        )

    def apply(
        self, offsets: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbol ids and return per-word offsets and the flattened token ids.

        Words with the same number of parts form one matrix. Each step removes a column, then adds the
        words whose initial length matches the new width, so rows never need padding.
        """
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        tokens = symbols.astype(np.int64)
        counts = lengths.copy()
        for word in np.flatnonzero(lengths > SHORT_WORD_LIMIT):
            merged = self._merge_long(
                tokens[offsets[word] : offsets[word + 1]].tolist()
            )
            tokens[starts[word] : starts[word] + len(merged)], counts[word] = (
                merged,
                len(merged),
            )

        max_len = int(lengths[lengths <= SHORT_WORD_LIMIT].max(initial=0))
        words = np.empty(0, np.int64)
        parts = np.empty((0, max_len), np.int64)
        ranks = np.empty((0, max_len), np.int32)
        for width in range(max_len, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            new_parts = tokens[starts[new_words, None] + columns]
            words = np.concatenate([words, new_words])
            parts = np.concatenate([parts, new_parts])
            ranks = np.concatenate([ranks, self._adjacent_ranks(new_parts)])

            merge_pos = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(words)), merge_pos] == self._no_rank
            tokens[starts[words[is_done], None] + columns], counts[words[is_done]] = (
                parts[is_done],
                width,
            )
            words, parts, ranks = words[~is_done], *self._step(
                parts[~is_done], ranks[~is_done], merge_pos[~is_done]
            )
        return lengths_to_offsets(counts), tokens[concat_ranges(starts, counts)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        positions = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[positions] == pairs, self._ranks[positions], self._no_rank
        )

    def _adjacent_ranks(self, parts: np.ndarray) -> np.ndarray:
        ranks = np.full(parts.shape, self._no_rank, np.int32)
        ranks[:, :-1] = self._rank(parts[:, :-1], parts[:, 1:])
        return ranks

    def _step(
        self, parts: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row: the part at that row's entry in ``positions`` and the next part."""
        rows = np.arange(len(parts))
        width = parts.shape[1] - 1
        parts[rows, positions] = self._merged[ranks[rows, positions]]
        ranks[rows, positions] = self._no_rank
        keep_mask = np.arange(width + 1) != positions[:, None] + 1
        parts = parts[keep_mask].reshape(len(rows), width)
        ranks = ranks[keep_mask].reshape(len(rows), width)
        for left_positions in (positions - 1, positions):
            valid_rows = np.flatnonzero(
                (left_positions >= 0) & (left_positions < width - 1)
            )
            left = left_positions[valid_rows]
            ranks[valid_rows, left] = self._rank(
                parts[valid_rows, left], parts[valid_rows, left + 1]
            )
        return parts, ranks

    def _merge_long(self, parts: list[int | None]) -> list[int]:
        """Merge a long word using a heap. Deleted parts become None and are skipped via a doubly linked list."""
        end = len(parts)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rank(pos: int) -> int | None:
            has_pair = pos >= 0 and parts[pos] is not None and next_pos[pos] < end
            return (
                self._rank_of.get(parts[pos] << 32 | parts[next_pos[pos]])
                if has_pair
                else None
            )

        heap = [
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            deleted_pos = next_pos[pos]
            parts[pos], parts[deleted_pos] = int(self._merged[rank]), None
            next_pos[pos], prev_pos[next_pos[deleted_pos]] = next_pos[deleted_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [part for part in parts if part is not None]
