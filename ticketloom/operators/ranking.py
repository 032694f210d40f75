"""Exact row numbers and percentiles, without sorting a table or a large group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.operators.lookup import lookup
from ticketloom.session import materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33

# Number of low bits dropped in each histogram pass of the percentile search.
_RADIX_SHIFTS = (32, 16, 0)


def with_position(df: DataFrame, order: Sequence[Column], output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers following ``order``, which must be a total order.

    Rows are range-partitioned and numbered per partition, then offset by the cumulative partition sizes.
    Range boundaries come from sampling, so the sorted rows are materialized to avoid resampling on each use.
    """
    row_id = F.monotonically_increasing_id()
    numbered = materialize(
        df.orderBy(*order)
        .withColumn("_row", row_id)
        .withColumns(
            {
                "_range": F.shiftright("_row", _ROW_BITS),
                "_row": F.col("_row") % 2**_ROW_BITS,
            }
        )
    )
    # This window processes only one row per sort partition.
    offset_window = (
        Window.partitionBy(F.isnull("_range"))
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        numbered.groupBy("_range")
        .count()
        .select("_range", F.sum("count").over(offset_window).alias("_offset"))
    )
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(output_col, F.expr("coalesce(_offset, 0) + _row + 1"))
        .drop("_range", "_row", "_offset")
    )


def exact_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank ``percentiles`` of the bigint ``value_col`` per ``key_col``, at rank ceil(n * p / 100).

    Uses radix selection instead of sorting. A histogram of the high bits locates the bucket containing
    each rank, and two more histograms refine it, each with at most 65,536 bins regardless of the
    bucket's row count. ``key_col`` must not be null; a struct of columns is never null.
    """

    def bucket_expr(shift: int, name: str = "_bucket") -> Column:
        return F.shiftright(value_col, shift).alias(name)

    def select_target_buckets(histogram: DataFrame) -> DataFrame:
        offset = F.sum("count").over(
            Window.partitionBy(key_col, "_percent").orderBy("_bucket")
        ) - F.col("count")
        matched = histogram.withColumn("_position", F.col("_position") - offset).filter(
            "_position between 1 and count"
        )
        return matched.select(
            key_col, "_percent", "_position", F.col("_bucket").alias("_found")
        )

    group_size = F.sum("count").over(Window.partitionBy(key_col))
    target_buckets = select_target_buckets(
        df.groupBy(key_col, bucket_expr(_RADIX_SHIFTS[0]))
        .count()
        .withColumn("_total", group_size)
        .withColumn("_percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn(
            "_position", F.expr("greatest((_total * _percent + 99) div 100, 1)")
        )
    )
    for coarse_shift, fine_shift in pairwise(_RADIX_SHIFTS):
        bucketed = df.select("*", bucket_expr(coarse_shift, "_found"))
        candidates = lookup(
            bucketed,
            materialize(target_buckets),
            [key_col, "_found"],
            "inner",
            spread_by=df.columns,
        )
        target_buckets = select_target_buckets(
            candidates.groupBy(
                key_col, "_percent", "_position", bucket_expr(fine_shift)
            ).count()
        )
    agg_exprs = [
        F.expr(f"min(if(_percent = {percent}, _found, null)) as {name}")
        for name, percent in percentiles.items()
    ]
    return target_buckets.groupBy(key_col).agg(*agg_exprs)
