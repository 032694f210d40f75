"""Cluster rows before writing so that readers can skip most pages using Parquet statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Readers skip whole pages, and Parquet's default of 20,000 rows per page is too coarse for effective pruning.
PAGE_ROWS = 1_024
SMALL_PAGES = {"parquet.page.row.count.limit": PAGE_ROWS}

RANGE_ROWS = 16 * PAGE_ROWS


def cluster_by_two_keys(
    df: DataFrame, partition_cols: Sequence[str], unique_key: str, secondary_key: str
) -> DataFrame:
    """Sort each task's rows within ``partition_cols`` for lookups by either key, without a shuffle.

    Rows are split into ``unique_key`` ranges of RANGE_ROWS rows each, regardless of the key distribution,
    and each range is sorted by ``secondary_key``. A lookup by ``unique_key`` reads one range per file; a
    lookup by ``secondary_key`` reads about one page per range in addition to the matching rows. The sort
    direction alternates between ranges, since a page crossing a boundary would otherwise span all values.
    """
    ranged_df = df.sortWithinPartitions(*partition_cols, unique_key).withColumn(
        "_range", F.expr(f"monotonically_increasing_id() div {RANGE_ROWS}")
    )
    asc_key, desc_key = (
        F.when(F.col("_range") % 2 == parity, F.col(secondary_key)) for parity in (0, 1)
    )
    return ranged_df.sortWithinPartitions(
        *partition_cols, "_range", asc_key, desc_key.desc(), unique_key
    ).drop("_range")


def bloom_filter_options(column: str) -> dict[str, object]:
    """Return Bloom filter write options, so lookups skip files that lack a value within their min/max range."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{column}": 8,
    }
