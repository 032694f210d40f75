"""Tokenizer wrappers for Spark tasks: SentencePiece for ``.model`` files, the tokenizers library for ``.json``."""

import os
import uuid
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from ticketloom.llm.arrays import lengths_to_offsets, take_lists
from ticketloom.llm.words import EncodedWords

# Each worker resets its token id cache once it exceeds this many words (about 40 bytes per word).
REMEMBERED_WORDS = 2_000_000


def _flatten(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
    return offsets, np.fromiter(chain.from_iterable(lists), np.uint32, offsets[-1])


class PieceEncoder:
    """Encoder backed by a SentencePiece model. Does not add BOS or EOS tokens."""

    def __init__(self, content: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        text_piece_ids = (
            i
            for i in range(len(model))
            if not (model.is_byte(i) or model.is_control(i))
        )
        self._inner_pairs = {
            pair for i in text_piece_ids for pair in pairwise(model.id_to_piece(i))
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids."""
        ids = self._model.encode(texts.to_pylist(), return_type="numpy", num_threads=1)
        return lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64, len(ids))
        ), np.concatenate(ids).astype(np.uint32)

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Return the [start, end) character offsets of each token."""
        return self._model.encode(text, return_type="offset_mapping")["offsets"]

    def always_splits(self, before: str, after: str) -> bool:
        """Return whether there is always a token boundary between these adjacent characters.

        This holds if normalisation leaves the pair unchanged and no piece contains it. No merge can
        then span the boundary, so each side is tokenized independently.
        """
        pair = (before + after).replace(" ", "▁")
        if tuple(pair) in self._inner_pairs:
            return False
        return self._model.normalize(f"0{before}{after}0").endswith(f"0{pair}0")


class _WordCache:
    """Per-worker cache of each word's token ids, looked up by binary search on the word hash."""

    def __init__(self):
        self.hashes = np.empty(0, np.uint64)
        self.entries = np.empty(0, np.int32)
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def lacks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the cache misses."""
        return np.searchsorted(self.hashes, hashes, "left") == np.searchsorted(
            self.hashes, hashes, "right"
        )

    def add(self, hashes: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> None:
        """Add new words to the cache. They must be sorted by hash."""
        positions = np.searchsorted(self.hashes, hashes)
        num_cached = len(self.hashes)
        self.hashes = np.insert(self.hashes, positions, hashes)
        self.entries = np.insert(
            self.entries, positions, np.arange(num_cached, num_cached + len(hashes))
        )
        self.bounds = np.concatenate([self.bounds, offsets[1:] + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])


class JsonEncoder:
    """Encoder backed by the tokenizers library, with special tokens, truncation and padding disabled."""

    def __init__(self, content: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        splitter = tokenizer.pre_tokenizer
        self._word_ends = {
            char
            for char in " \t\n\x0b\x0c\r"
            if splitter
            and splitter.pre_tokenize_str(f"a{char}b")[0][1] == (0, 1)
            and char not in "".join(added_tokens)
        }
        probes = ["One", "two,", "'s", "3", "(é)"]
        self._drops_spaces = len(self._word_ends) == 6 and all(
            self._ids([char + char.join(probes) + char * 2])
            == [list(chain(*self._ids(probes)))]
            for char in self._word_ends
        )
        self._memory = _WordCache()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        # Encode in small batches to limit memory: each encoding takes a kilobyte or more.
        batches = (texts[start : start + 1024] for start in range(0, len(texts), 1024))
        return [
            e.ids
            for batch in batches
            for e in self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened token ids.

        If the tokenizer splits on whitespace and discards it, a word's ids do not depend on context,
        so only words missing from the worker's cache are tokenized.
        """
        if not self._drops_spaces:
            return _flatten(self._ids(texts.to_pylist()))
        if len(self._memory.hashes) > REMEMBERED_WORDS:
            self._memory = _WordCache()
        words = EncodedWords.of(texts)
        cache = self._memory
        order = np.argsort(words.distinct_hashes)
        hashes = words.distinct_hashes[order]
        is_miss = cache.lacks(hashes)
        uncached_words = (
            words.distinct.take(order[is_miss]).to_numpy(zero_copy_only=False).tolist()
        )
        cache.add(hashes[is_miss], *_flatten(self._ids(uncached_words)))
        entries = np.empty(len(order), np.int64)
        entries[order] = cache.entries[np.searchsorted(cache.hashes, hashes)]
        return words.expand(*take_lists(cache.bounds, cache.ids, entries))

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Return the [start, end) character offsets of each token."""
        return self._tokenizer.encode(text, add_special_tokens=False).offsets

    def always_splits(self, before: str, after: str) -> bool:
        """Return whether there is always a token boundary between these adjacent characters.

        This holds where the pre-tokenizer ends a word, since the model then encodes each side independently.
        """
        return before.isalpha() and after in self._word_ends


Encoder = PieceEncoder | JsonEncoder
_ENCODERS = {".model": PieceEncoder, ".json": JsonEncoder}


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer file broadcast to the tasks of one job. Each worker loads it once."""

    job: str
    suffix: str
    content: Broadcast = field(compare=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Self:
        """Broadcast the file at ``path``, which only the driver needs. A bare name resolves under TOKENIZER_DIR."""
        file = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ["TOKENIZER_DIR"], path)
        )
        if file.suffix not in _ENCODERS:
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
        return cls(
            uuid.uuid4().hex,
            file.suffix,
            spark.sparkContext.broadcast(file.read_bytes()),
        )


@lru_cache(maxsize=1)
def load(tokenizer: BroadcastTokenizer) -> Encoder:
    """Return the job's encoder, cached per worker."""
    return _ENCODERS[tokenizer.suffix](tokenizer.content.value)
