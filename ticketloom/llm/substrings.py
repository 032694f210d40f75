"""Substring deduplication: remove passages that occur more than once in a corpus.

Each sliding window of a fixed number of words gets a Rabin-Karp hash. Spark counts the hashes, and
each document's duplicate windows are merged into maximal intervals, which are then removed.

A second, independent hash selects the partition in which a window is counted. Two different windows
therefore collide only if both their 64-bit hash and their partition match. At ten million windows
per partition, this affects about one window in 10**12, regardless of corpus size.
"""

import math
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.llm.arrays import lengths_to_offsets, group_by_bucket, to_lists
from ticketloom.llm.tasks import Columns, map_texts, shuffle_partitions
from ticketloom.llm.texts import WORD_PATTERN, join_lists, keyed_texts
from ticketloom.llm.words import RollingHash, EncodedWords
from ticketloom.session import materialize

# Approximate limit on the text whose windows one task counts (roughly ten million words).
BUCKET_BYTES = 64 * 2**20

_PARTITION_BASE = 0xC2B2AE3D27D4EB4D
_WORD = re.compile(WORD_PATTERN)


def _bucket_windows(docs: pa.RecordBatch, width: int, buckets: int) -> Columns:
    """Emit each distinct window in the slice once to its hash bucket, and bucket local duplicates by document.

    Windows that repeat within the slice are flagged ``certain`` and need no global count. Bucketing
    them by document avoids skew when a passage appears in a large fraction of the corpus.
    """
    words = EncodedWords.of(docs["text"])
    doc_indices, starts = words.windows(width)
    row_keys = docs["row_key"].to_numpy()[doc_indices]
    hashes = RollingHash(words).of(starts, width)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    counts = np.bincount(codes)
    distinct_indices = np.empty(len(counts), np.int64)
    distinct_indices[codes] = np.arange(len(codes))
    duplicate_indices = np.flatnonzero(counts[codes] > 1)
    output_indices = np.concatenate([distinct_indices, duplicate_indices])
    partition_hashes = RollingHash(words, _PARTITION_BASE).of(
        starts[distinct_indices], width
    )
    return group_by_bucket(
        np.concatenate([partition_hashes, row_keys[duplicate_indices]]) % buckets,
        hash=hashes[output_indices],
        row_key=row_keys[output_indices],
        certain=np.arange(len(output_indices)) >= len(distinct_indices),
    )


def _bucket_count(texts: DataFrame) -> int:
    """Compute the bucket count from text bytes. File sizes would underestimate it, as duplicates compress well."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(text_bytes / BUCKET_BYTES), shuffle_partitions(texts.sparkSession)
    )


def _repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return (row_key, repeated) with each document's window hashes that occur more than once in the corpus."""
    num_buckets = _bucket_count(texts)
    # A slice's output depends on its rows, so sort to ensure that a retried task produces the same slices.
    bucketed = map_texts(
        texts.select("row_key", "text").sortWithinPartitions("row_key"),
        partial(_bucket_windows, width=width, buckets=num_buckets),
        "bucket int, hash array<long>, row_key array<long>, certain array<boolean>",
    )
    return (
        bucketed.repartitionById(num_buckets, "bucket")
        .select("bucket", F.inline(F.arrays_zip("hash", "row_key", "certain")))
        .withColumn("count", F.count("*").over(Window.partitionBy("hash", "bucket")))
        .filter("certain or count > 1")
        .groupBy("row_key")
        .agg(F.collect_set("hash").alias("repeated"))
    )


def _merge_intervals(
    doc_indices: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge windows into maximal intervals and return (document indices, starts, ends). ``starts`` must be sorted."""
    is_interval_start = (np.diff(doc_indices, prepend=-1) != 0) | (
        np.diff(starts, prepend=0) > width
    )
    return (
        doc_indices[is_interval_start],
        starts[is_interval_start],
        starts[np.roll(is_interval_start, -1)] + width,
    )


def _remove_intervals(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    """Remove the given word intervals and their trailing whitespace from ``text``."""
    offsets = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    keep_starts = [0, *(offsets[end] for end in ends)]
    keep_ends = [*(offsets[start] for start in starts), len(text)]
    return "".join(text[begin:end] for begin, end in zip(keep_starts, keep_ends))


def _remove_windows(docs: pa.RecordBatch, width: int) -> Columns:
    words = EncodedWords.of(docs["text"])
    doc_indices, starts = words.windows(width)
    is_duplicate = pc.is_in(
        RollingHash(words).of(starts, width), docs["repeated"].flatten()
    )
    duplicate_indices = np.flatnonzero(is_duplicate.to_numpy(zero_copy_only=False))
    doc_indices, starts, ends = _merge_intervals(
        doc_indices[duplicate_indices], starts[duplicate_indices], width
    )
    starts, ends = starts - words.bounds[doc_indices], ends - words.bounds[doc_indices]

    interval_counts = np.bincount(doc_indices, minlength=len(docs))
    offsets = lengths_to_offsets(interval_counts)
    deduped_texts = [
        _remove_intervals(
            docs["text"][row].as_py(),
            starts[offsets[row] : offsets[row + 1]],
            ends[offsets[row] : offsets[row + 1]],
        )
        for row in np.flatnonzero(interval_counts)
    ]
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[offsets]),
        "removed": to_lists(
            offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
        "text": pc.replace_with_mask(
            docs["text"],
            interval_counts > 0,
            pa.array(deduped_texts, docs["text"].type),
        ),
    }


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove duplicate passages, returning (doc_id, n_words, n_removed, removed, text) for each row.

    A word is removed if it falls in a window of ``width`` words whose exact sequence also occurs
    elsewhere in the input, including in the same document. No occurrence is retained. ``removed``
    lists zero-based ``[start, end)`` word intervals. Whitespace between remaining words is preserved.

    Null text is treated as empty, and text shorter than a window is unchanged. Duplicate rows count
    as duplicate text. IDs may be null or duplicated, and empty input returns no rows. Time and
    memory per document are linear in its length.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    texts = keyed_texts(docs)
    with_duplicate_hashes = join_lists(
        texts, materialize(_repeated_windows(texts, width)), "row_key", "left"
    )
    return map_texts(
        with_duplicate_hashes.select("doc_id", "text", "repeated"),
        partial(_remove_windows, width=width),
        "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string",
    )
