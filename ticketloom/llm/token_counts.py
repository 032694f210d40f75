"""Compute exact token counts, distributing very large documents across tasks.

A long text is split into overlapping chunks, and each chunk is tokenized independently, with
offsets. Tokens near a chunk's edges may be wrong, but those between two stable boundaries are
correct. A stable boundary is a position that the vocabulary guarantees no token can span. Adjacent
chunks are spliced at a stable boundary that both report. If an overlap has none, the document is
rechunked with a larger overlap.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.encoders import Encoder, BroadcastTokenizer, load
from ticketloom.llm.tasks import Columns, map_texts, shuffle_partitions
from ticketloom.llm.texts import keyed_texts
from ticketloom.session import materialize

_OVERLAP_GROWTH_FACTOR = 16
# Adjacent chunks both list boundaries from the start of their overlap, so the first few suffice to find a match.
_MAX_BOUNDARY_CANDIDATES = 4


def _count_unchunked(docs: pa.RecordBatch, tokenizer: BroadcastTokenizer) -> Columns:
    offsets, _ = load(tokenizer).encode(docs["text"])
    return {
        "doc_id": docs["doc_id"],
        "n_bytes": pc.binary_length(docs["text"]),
        "n_tokens": np.diff(offsets),
    }


def _split_into_chunks(docs: pa.RecordBatch, step: int, overlap: int) -> Columns:
    """Split texts so that chunk n starts at ``n * step`` and shares ``overlap`` characters with the next chunk."""
    chunks = []
    for row_id, text in zip(docs["serial"].to_pylist(), docs["text"].to_pylist()):
        starts = range(0, max(len(text) - overlap, 1), step)
        for chunk_index, start in enumerate(starts):
            chunks.append(
                (
                    row_id,
                    chunk_index,
                    start == starts[-1],
                    text[start : start + step + overlap],
                )
            )
    return dict(zip(("serial", "chunk", "is_last", "text"), map(list, zip(*chunks))))


def _stable_boundaries(
    encoder: Encoder, text: str, offsets: list[tuple[int, int]], overlap_range: range
) -> Iterator[tuple[int, int]]:
    """Yield (offset within the overlap, preceding token count in ``text``) for each stable boundary in the overlap."""
    for position in overlap_range[1:]:
        if encoder.always_splits(text[position - 1], text[position]):
            tokens_before = bisect_left(offsets, position, key=itemgetter(0))
            if tokens_before and offsets[tokens_before - 1][1] == position:
                yield position - overlap_range.start, tokens_before


def _encode_chunks(
    chunks: pa.RecordBatch, tokenizer: BroadcastTokenizer, step: int, overlap: int
) -> Columns:
    encoder = load(tokenizer)
    columns = {
        "serial": chunks["serial"],
        "chunk": chunks["chunk"],
        "n_tokens": [],
        "head": [],
        "tail": [],
    }
    for chunk in chunks.to_pylist():
        offsets = encoder.offsets(chunk["text"])
        columns["n_tokens"].append(len(offsets))
        for side, start, has_overlap in (
            ("head", 0, chunk["chunk"] > 0),
            ("tail", step, not chunk["is_last"]),
        ):
            boundaries = _stable_boundaries(
                encoder, chunk["text"], offsets, range(start, start + overlap)
            )
            columns[side].append(
                list(islice(boundaries, _MAX_BOUNDARY_CANDIDATES))
                if has_overlap
                else None
            )
    return columns


def _count_chunked(
    texts: DataFrame, tokenizer: BroadcastTokenizer, step: int, overlap: int
) -> DataFrame:
    """Return (serial, n_tokens, n_chunks, aligned). A count is valid only if all adjacent chunks are aligned."""
    chunks = map_texts(
        texts.select("serial", "text"),
        partial(_split_into_chunks, step=step, overlap=overlap),
        "serial long, chunk long, is_last boolean, text string",
    )
    encoded = map_texts(
        chunks.repartition(shuffle_partitions(texts.sparkSession), "serial", "chunk"),
        partial(_encode_chunks, tokenizer=tokenizer, step=step, overlap=overlap),
        "serial long, chunk long, n_tokens long, head map<long, long>, tail map<long, long>",
    )
    # Avoid double counting: subtract this chunk's tokens before the splice and the previous chunk's tokens after it.
    over_clause = "over (partition by serial order by chunk)"
    return (
        encoded.selectExpr(
            "*",
            f"lag(tail) {over_clause} as left_tail",
            f"lag(n_tokens) {over_clause} as left_tokens",
        )
        .withColumn(
            "splice",
            F.expr("array_min(array_intersect(map_keys(left_tail), map_keys(head)))"),
        )
        .withColumn(
            "surplus",
            F.expr("if(chunk = 0, 0, head[splice] + left_tokens - left_tail[splice])"),
        )
        .groupBy("serial")
        .agg(
            F.expr("sum(n_tokens - surplus) as n_tokens"),
            F.expr("count(*) as n_chunks"),
            F.expr("every(surplus is not null) as aligned"),
        )
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Count tokens, returning (doc_id, n_bytes, n_tokens, n_chunks) for each row.

    The count matches tokenizing the full text in one pass, without BOS or EOS tokens. Texts of up
    to ``chunk_chars`` characters are counted without a shuffle. A text with no stable boundary,
    such as one repeated letter, falls back to a single chunk, as no split would give an exact count.

    Null text is treated as empty and has no tokens. Rows are processed independently, so IDs may
    be null or duplicated. Empty input returns no rows.
    """
    if not 2 <= overlap_chars <= chunk_chars:
        raise ValueError("an overlap must have from 2 to chunk_chars characters")
    tokenizer = BroadcastTokenizer.of(docs.sparkSession, tokenizer_path)
    texts = keyed_texts(docs).drop("row_key")
    is_long = F.length("text") > chunk_chars
    unchunked_counts = map_texts(
        texts.filter(~is_long),
        partial(_count_unchunked, tokenizer=tokenizer),
        "doc_id long, n_bytes long, n_tokens long",
    )
    results = [unchunked_counts.withColumn("n_chunks", F.lit(1).cast("long"))]

    row_id = F.monotonically_increasing_id()
    n_bytes = F.octet_length("text").cast("long")
    long_texts = materialize(
        texts.filter(is_long).withColumns({"serial": row_id, "n_bytes": n_bytes})
    )
    pending, overlap = long_texts, overlap_chars
    while not pending.isEmpty():
        counts = materialize(
            _count_chunked(pending, tokenizer, max(chunk_chars, overlap), overlap)
        )
        results.append(
            long_texts.join(counts.filter("aligned"), "serial").select(
                *results[0].columns
            )
        )
        pending = long_texts.join(counts.filter("not aligned"), "serial", "left_semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR
    return reduce(DataFrame.unionByName, results)
