"""Compact shuffle encoding for many short integer records: one binary row per input slice and destination bucket.

A Spark row uses eight bytes per value plus per-row overhead. The packed format stores only the
significant bytes of each value plus a 4-bit length, and delta-encodes the first field against the
previous record. Records therefore compress best when sorted by their first field.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from ticketloom.llm.arrays import lengths_to_offsets, from_binary, to_binary
from ticketloom.llm.tasks import Columns, retain_freed_memory, slice_batch

PACKED_RECORDS_SCHEMA = "bucket int, sizes binary, parcel binary"

# Records use a columnar layout: one array per field.
type Records = Sequence[np.ndarray] | np.ndarray

_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_SUMMED_AT_ONCE = 1_500_000
# An odd constant with well-mixed bits, for multiplicative hashing.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def unaligned_64bit_view(buffer: np.ndarray) -> np.ndarray:
    """Return a view of the uint64 at each byte offset of ``buffer``, which must end in eight padding bytes."""
    return np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ``keys`` and their original indices. Keys must be non-negative.

    A plain sort is several times faster than argsort, so the index is packed into the key's low bits when it fits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


def pack_records(buckets: np.ndarray, records: Records) -> Columns:
    """Encode int64 ``records`` as PACKED_RECORDS_SCHEMA columns. ``buckets`` gives each record's destination."""
    retain_freed_memory()
    counts = np.bincount(buckets)
    width = len(records) + len(records) % 2
    bucket_ids = np.flatnonzero(counts)
    order = np.argsort(buckets.astype(np.min_scalar_type(len(counts))), kind="stable")
    row_offsets = lengths_to_offsets(counts[bucket_ids])
    rows = np.zeros((len(order), width), np.int64)
    first_field = records[0].take(order)
    rows[1:, 0], rows[row_offsets[:-1], 0] = (
        np.diff(first_field),
        first_field[row_offsets[:-1]],
    )
    for i in range(1, len(records)):
        rows[:, i] = records[i].take(order)

    values = rows.view(np.uint64).ravel()
    sizes = (values > _BYTE_MASKS[4]).view(np.uint8) * 4
    for max_value in _BYTE_MASKS[:4]:
        sizes += (values > max_value).view(np.uint8)
    byte_offsets = lengths_to_offsets(sizes)
    buffer = np.empty(byte_offsets[-1] + 8, np.uint8)
    # Write all eight bytes of each value; the next value overwrites the unused high bytes.
    unaligned_64bit_view(buffer)[byte_offsets[:-1]] = values
    return {
        "bucket": bucket_ids,
        "sizes": to_binary(row_offsets * width // 2, sizes[::2] | sizes[1::2] << 4),
        "parcel": to_binary(byte_offsets[row_offsets * width], buffer),
    }


def _decode_records(batch: pa.RecordBatch, fields: int) -> np.ndarray:
    (size_offsets, packed_sizes), width = (
        from_binary(batch["sizes"]),
        fields + fields % 2,
    )
    sizes = np.stack([packed_sizes & 15, packed_sizes >> 4], axis=1).ravel()
    values = unaligned_64bit_view(np.pad(from_binary(batch["parcel"])[1], (0, 8)))[
        lengths_to_offsets(sizes)[:-1]
    ]
    values &= _BYTE_MASKS.take(sizes)
    records = values.view(np.int64).reshape(-1, width).T[:fields].copy()
    row_offsets = 2 * size_offsets // width
    prefix_sums = lengths_to_offsets(records[0])
    records[0] = prefix_sums[1:] - np.repeat(
        prefix_sums[row_offsets[:-1]], np.diff(row_offsets)
    )
    return records


def unpack_records(
    batches: Iterable[pa.RecordBatch], fields: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (bucket, decoded records) for each slice of consecutive packed rows with the same bucket."""
    retain_freed_memory()
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        for start, end in pairwise(
            np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
        ):
            for chunk in slice_batch(batch.slice(start, end - start), "parcel"):
                yield int(buckets[start]), _decode_records(chunk, fields)


def sum_consecutive_by_key(records: Records, keys: int) -> list[np.ndarray]:
    """Group consecutive records by their first ``keys`` fields and sum the remaining fields."""
    is_run_start = np.zeros(len(records[0]), bool)
    is_run_start[:1] = True
    for key in records[:keys]:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return [key.take(starts) for key in records[:keys]] + [
        np.add.reduceat(field, starts) for field in records[keys:]
    ]


def partial_sum_by_key(records: Records, keys: int) -> list[np.ndarray]:
    """Run a fast map-side :func:`sum_by_key`. A few duplicate keys may remain; small first fields end up sorted."""
    hashes = reduce(
        lambda acc, key: (acc + key) * _HASH_MULTIPLIER, records[:keys], 0
    ) >> 42 & (2**22 - 1)
    _, order = sort_with_indices(np.clip(records[0], 0, 2**20 - 1) << 22 | hashes)
    return sum_consecutive_by_key([field.take(order) for field in records], keys)


def merge_record_batches(batches: Iterable[np.ndarray], keys: int) -> np.ndarray:
    """Concatenate one or more ``batches``, aggregating with :func:`sum_by_key` only if the input is large."""
    batches = iter(batches)
    buffered = []
    num_records = 0
    for batch in batches:
        buffered.append(batch)
        num_records += batch.shape[1]
        if num_records > _SUMMED_AT_ONCE:
            return np.stack(sum_by_key(chain(buffered, batches), keys))
    return np.concatenate(buffered, axis=1)


def sum_by_key(batches: Iterable[Records], keys: int) -> list[np.ndarray]:
    """Group records by their first ``keys`` fields and sum the rest. Return an empty list if there are no batches.

    Batches are aggregated incrementally, so memory scales with the number of distinct keys rather than records.
    """

    def aggregate_tables(tables: list[pa.Table]) -> pa.Table:
        names = tables[0].column_names
        groups = pa.concat_tables(tables).group_by(names[:keys], use_threads=False)
        return groups.aggregate(
            [(name, "sum") for name in names[keys:]]
        ).rename_columns(names)

    tables, pending_rows = [], 0
    for batch in batches:
        tables.append(pa.table({str(i): field for i, field in enumerate(batch)}))
        pending_rows += len(tables[-1])
        if pending_rows > max(_SUMMED_AT_ONCE, len(tables[0])):
            tables, pending_rows = [aggregate_tables(tables)], 0
    return (
        [field.to_numpy() for field in aggregate_tables(tables).columns]
        if tables
        else []
    )
