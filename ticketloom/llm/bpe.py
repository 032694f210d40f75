"""Encode documents to byte-pair encoding (BPE) token ids and decode ids to text, without a shuffle.

The vocabulary comes from a ``.json`` file in the tokenizers library's format. The normalizer and
pre-tokenizer run as configured in that file. Merges are applied by :mod:`ticketloom.llm.merges`.

Each task splits its texts into *runs*, a space plus a word, whose ids do not depend on context. It
encodes only the distinct runs missing from the worker's cache. Most are *simple* runs, a Latin word
plus trailing punctuation, and take a vectorized fast path if probing shows how the tokenizer splits them.
"""

import json
import re
from functools import lru_cache, partial
from itertools import product
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    from_lists,
    take_lists,
    to_binary,
    to_lists,
)
from ticketloom.llm.encoders import BroadcastTokenizer
from ticketloom.llm.merges import MergeTable
from ticketloom.llm.tasks import Columns, retain_freed_memory, map_texts
from ticketloom.llm.texts import keyed_texts

# Each worker caches the ids of the first runs it sees, without eviction. These soon cover all frequent runs.
MAX_CACHE_BYTES = 8 * 2**20

# Lead bytes of possible non-ASCII whitespace characters, keyed by UTF-8 sequence length.
_WHITESPACE_LEAD_BYTES = {2: [0xC2], 3: [0xE1, 0xE2, 0xE3]}
_DECODED_SCHEMA = "doc_id long, n_tokens long, ids binary, text binary"
_UNSUPPORTED_SETTINGS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_PROBE_TEXT = "One  two,\n 's 3 45 (é) \t é ́x ?! .  Σ ΟΣ "

_LETTERS = ascii_lowercase + "".join(filter(str.islower, map(chr, range(0xDF, 0x100))))
_PUNCTUATION = '!"#$%&()*+,./:;=?@-'
_SIMPLE_RUN_PATTERN = f"^ [A-Z]?[{_LETTERS}]+[{_PUNCTUATION}]*$"
_SIMPLE_RUN_PROBES = [
    f" {_LETTERS * 4}{_PUNCTUATION}",
    *(f" {capital}re" for capital in ascii_uppercase),
    *(
        f" {letter}{mark * times}"
        for letter in _LETTERS
        for mark in _PUNCTUATION
        for times in (1, 4)
    ),
]


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping: printable bytes map to themselves, the rest to U+0100 onward."""
    replacement_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(replacement_code_points)
        )
        for byte in range(256)
    ]


def split_runs(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts before each space not preceded by whitespace, returning per-text offsets and the runs."""
    offsets, data = from_binary(texts)
    split_points = np.flatnonzero((data[1:] == 32) & (data[:-1] > 32)) + 1
    for length, lead_bytes in _WHITESPACE_LEAD_BYTES.items():
        split_points = split_points[
            ~np.isin(data[np.maximum(split_points - length, 0)], lead_bytes)
        ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    return np.searchsorted(run_offsets, offsets), to_binary(run_offsets, data).view(
        pa.string()
    )


class Vocabulary:
    """A tokenizer's id-to-token mapping, which is all that decoding requires."""

    def __init__(self, config: dict):
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = config["model"]["vocab"] | added_tokens
        decoder = (config["decoder"] or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder} is not supported")
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_alphabet())}
        token_bytes = [None] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            is_byte_level = decoder and all(
                symbol in symbol_to_byte for symbol in token
            )
            token_bytes[token_id] = (
                bytes(map(symbol_to_byte.get, token))
                if is_byte_level
                else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._separator = pa.scalar(b"" if decoder else b" ")

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode each list of ids to bytes. Without a decoder, raw tokens are joined with spaces."""
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        return pc.binary_join(to_lists(offsets, tokens), self._separator)


class BytePairEncoder:
    """A byte-level BPE encoder. It does not add special tokens, truncate or pad."""

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model.get("type") != "BPE" or any(
            model.get(setting) for setting in _UNSUPPORTED_SETTINGS
        ):
            raise ValueError(
                f"the model must be BPE, without {', '.join(_UNSUPPORTED_SETTINGS)}"
            )
        unsupported_flags = [
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if config["normalizer"] else []),
        ]
        if any(
            token[flag] for token in added_tokens for flag in unsupported_flags
        ) or any(" " in token["content"] for token in added_tokens):
            raise ValueError("added tokens must match literally and hold no space")

        vocabulary = model["vocab"]
        alphabet = _byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        merge_rules = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merge_triples = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merge_rules
        ]
        self._merges = MergeTable(np.array(merge_triples, np.int64).reshape(-1, 3))
        self._inner_ids, self._final_ids = np.zeros((2, 512), np.int64)
        for table, token_suffix in ((self._inner_ids, ""), (self._final_ids, suffix)):
            if not all(symbol + token_suffix in vocabulary for symbol in alphabet):
                raise ValueError("the vocabulary must have a token for every byte")
            table[list(map(ord, alphabet))] = [
                vocabulary[symbol + token_suffix] for symbol in alphabet
            ]

        self._added = {token["content"]: token["id"] for token in added_tokens}
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._split_at_added = re.compile(
            f"({'|'.join(added_patterns) or '(?!)'})"
        ).split
        pipeline = tokenizers.Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            pipeline.normalizer.normalize_str if pipeline.normalizer else str
        )
        self._split = (
            pipeline.pre_tokenizer.pre_tokenize_str
            if pipeline.pre_tokenizer
            else lambda _: []
        )
        probe_words = [
            word
            for run in split_runs(pa.array([_PROBE_TEXT]))[1].to_pylist()
            for word in self._words(run)
        ]
        if (
            not probe_words
            or probe_words != self._words(_PROBE_TEXT)
            or not set("".join(probe_words)) <= set(alphabet)
        ):
            raise ValueError(
                "the splitting rule must give byte-level words that end before spaces"
            )

        self._letter_of_byte = np.array(list(map(ord, alphabet)))
        self._plain_style = self._probed_style()
        self._known_runs = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts``, returning per-text offsets and a flat array of token ids."""
        text_offsets, runs = split_runs(texts)
        dict_encoded = runs.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_encoded.dictionary, self._known_runs)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        uncached_runs = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_runs) + np.arange(
            len(uncached_runs)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_runs(uncached_runs)])
        if (
            self._known_runs.nbytes + uncached_runs.nbytes + ids.nbytes
            <= MAX_CACHE_BYTES
        ):
            self._known_runs, self._known_ids = (
                pa.concat_arrays([self._known_runs, uncached_runs]),
                ids,
            )
        run_offsets, values = take_lists(
            *from_lists(ids), cache_indices[dict_encoded.indices.to_numpy()]
        )
        return run_offsets[text_offsets], values

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _probed_style(self) -> tuple[bool, bool] | None:
        """Detect the ``(lowercase, keep_space)`` settings for simple runs, or return None if the fast path is unsafe."""
        if any(
            set(token) <= set(ascii_uppercase + _LETTERS + _PUNCTUATION)
            for token in self._added
        ):
            return None
        probes = pa.array(_SIMPLE_RUN_PROBES)
        expected = self._encode_one_by_one(probes)
        styles = product([False, True], repeat=2)
        return next(
            (
                style
                for style in styles
                if self._encode_plain(probes, *style).equals(expected)
            ),
            None,
        )

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        if self._plain_style is None:
            return self._encode_one_by_one(runs)
        is_simple = np.array(pc.match_substring_regex(runs, _SIMPLE_RUN_PATTERN), bool)
        simple_ids = self._encode_plain(runs.filter(is_simple), *self._plain_style)
        all_ids = pa.concat_arrays(
            [simple_ids, self._encode_one_by_one(runs.filter(~is_simple))]
        )
        return all_ids.take(
            np.where(
                is_simple, np.cumsum(is_simple), len(simple_ids) + np.cumsum(~is_simple)
            )
            - 1
        )

    def _encode_plain(
        self, runs: pa.Array, lowercase: bool, keep_space: bool
    ) -> pa.ListArray:
        """Encode simple runs in bulk, each as two words: its letters and its (possibly empty) punctuation."""
        runs = pc.ascii_lower(runs) if lowercase else runs
        runs = runs if keep_space else pc.ascii_ltrim(runs, " ")
        (offsets, data), word_lengths = (
            from_binary(runs),
            pc.binary_length(pc.ascii_rtrim(runs, _PUNCTUATION)).to_numpy(),
        )
        word_offsets = np.append(
            np.column_stack([offsets[:-1], offsets[:-1] + word_lengths]), offsets[-1]
        )
        id_offsets, ids = self._merges.apply(
            word_offsets, self._symbols(word_offsets, self._letter_of_byte[data])
        )
        return to_lists(id_offsets[::2], ids.astype(np.uint32))

    def _symbols(self, offsets: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        symbols = self._inner_ids[code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        return symbols

    def _encode_one_by_one(self, runs: pa.Array) -> pa.ListArray:
        """Encode runs, pre-tokenizing each separately. Added tokens become single-symbol words so they are never merged."""
        words, run_offsets, added_ids = [], [0], {}
        for run in runs.to_numpy(zero_copy_only=False):
            for i, part in enumerate(self._split_at_added(run)):
                if i % 2:
                    added_ids[len(words)] = self._added[part]
                    words.append("!")
                else:
                    words += self._words(part)
            run_offsets.append(len(words))

        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        symbols = self._symbols(
            word_offsets, np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        )
        symbols[word_offsets[list(added_ids)]] = list(added_ids.values())
        id_offsets, ids = self._merges.apply(word_offsets, symbols)
        return to_lists(id_offsets[run_offsets], ids.astype(np.uint32))


@lru_cache(maxsize=2)
def _load_model[Model](kind: type[Model], tokenizer: BroadcastTokenizer) -> Model:
    return kind(json.loads(tokenizer.content.value))


def _broadcast_tokenizer(
    rows: DataFrame, path: str, *model_classes: type
) -> BroadcastTokenizer:
    """Broadcast the tokenizer file, failing fast on the driver if any of ``model_classes`` cannot load it."""
    tokenizer = BroadcastTokenizer.of(rows.sparkSession, path)
    if tokenizer.suffix != ".json":
        raise ValueError(f"{path} is not a .json tokenizer")
    for model_class in model_classes:
        _load_model(model_class, tokenizer)
    return tokenizer


def _encode(docs: pa.RecordBatch, tokenizer: BroadcastTokenizer) -> Columns:
    retain_freed_memory()
    offsets, ids = _load_model(BytePairEncoder, tokenizer).encode(docs["text"])
    return {
        "doc_id": docs["doc_id"],
        "n_tokens": np.diff(offsets),
        "ids": to_binary(offsets, ids.astype("<u4")),
    }


def _decode(rows: pa.RecordBatch, tokenizer: BroadcastTokenizer) -> Columns:
    offsets, data = from_binary(rows["ids"])
    text = _load_model(Vocabulary, tokenizer).decode(offsets // 4, data.view("<u4"))
    return {
        "doc_id": rows["doc_id"],
        "n_tokens": np.diff(offsets) // 4,
        "ids": rows["ids"],
        "text": text,
    }


def _cast_text_to_string(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    The ids match the tokenizers library's output for the file ``tokenizer`` without adding special
    tokens; a special token's string within a text still encodes to that token. Merges of equal rank
    are applied leftmost first. Null text is treated as empty and produces no ids. Texts and words
    are never truncated. Duplicate rows are preserved, ``doc_id`` may be null, other columns
    are ignored, and empty input produces empty output.
    """
    encode_batch = partial(
        _encode, tokenizer=_broadcast_tokenizer(docs, tokenizer, BytePairEncoder)
    )
    return map_texts(
        keyed_texts(docs).drop("row_key"),
        encode_batch,
        "doc_id long, n_tokens long, ids binary",
    )


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``n_tokens``, ``ids`` and ``text``.

    Special tokens are included in the text. Null ``ids`` decode to an empty string. Out-of-vocabulary
    ids are skipped, trailing bytes after the last complete id are dropped, and invalid UTF-8 is replaced
    with U+FFFD. Long rows, duplicates and empty input are handled as in :func:`encode_documents`.
    """
    aligned_ids = F.expr("coalesce(substring(ids, 1, int(length(ids) div 4 * 4)), X'')")
    rows = encoded.select(
        F.col("doc_id").cast("long").alias("doc_id"), aligned_ids.alias("ids")
    )
    decode_batch = partial(
        _decode, tokenizer=_broadcast_tokenizer(encoded, tokenizer, Vocabulary)
    )
    return _cast_text_to_string(
        map_texts(rows, decode_batch, _DECODED_SCHEMA, sliced_by="ids")
    )


def round_trip_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Run :func:`encode_documents` and :func:`decode_documents` in one pass, returning the ids and the text a model sees."""
    broadcast_tokenizer = _broadcast_tokenizer(
        docs, tokenizer, BytePairEncoder, Vocabulary
    )

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        return _decode(
            pa.record_batch(_encode(batch, broadcast_tokenizer)), broadcast_tokenizer
        )

    return _cast_text_to_string(
        map_texts(keyed_texts(docs).drop("row_key"), round_trip_batch, _DECODED_SCHEMA)
    )
