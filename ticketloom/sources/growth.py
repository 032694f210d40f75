"""Detect rows appended to a table since a job last read it, using only file metadata."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table's latest file modification time in epoch milliseconds, and a checksum of all its file metadata.
FileCursor = list[int]


def _is_full_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is an unfiltered file scan, optionally with projections."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and bool(df.inputFiles())


def _files(df: DataFrame) -> DataFrame:
    """Return a (written, checksum) row for each input file of ``df``, without opening the files."""
    patterns = [
        re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", unquote(url)) for url in df.inputFiles()
    ]
    return df.sparkSession.read.load(patterns, "binaryFile").selectExpr(
        "unix_millis(modificationTime) as written",
        "xxhash64(path, length, modificationTime) as checksum",
    )


def get_rows_added_since(
    df: DataFrame, cursor: FileCursor | None
) -> tuple[DataFrame | None, FileCursor | None]:
    """Return the rows from files added since ``cursor``, and the cursor for the next call.

    The DataFrame is None when an incremental read is not possible: on the first call, if a known file
    was modified or deleted, if a new file is backdated, or if ``df`` is not a full file scan.
    """
    if not _is_full_file_scan(df):
        return None, None
    watermark, expected_checksum = cursor or (0, None)
    known_hash = F.when(F.col("written") <= watermark, F.col("checksum"))
    *new_cursor, known_checksum = (
        _files(df)
        .agg(F.max("written"), F.bit_xor("checksum"), F.bit_xor(known_hash))
        .first()
    )
    if expected_checksum is None or known_checksum != expected_checksum:
        return None, new_cursor
    return (
        df.filter(
            F.col("_metadata.file_modification_time")
            > F.timestamp_millis(F.lit(watermark))
        ),
        new_cursor,
    )
