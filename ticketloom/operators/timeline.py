"""Skew-resistant window operations for keys with more events than fit in one task.

A window over ``partitionBy(key)`` sorts all of a key's rows in one task. These operators split time
into slices and apply the window within each slice. A second window then combines only the slice
boundary rows, so its size is bounded by the time range rather than the event count. The input is
read once and no joins are needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketloom.functions.times import HOUR, SECOND, floor_div


def slice_width(spark: SparkSession) -> int:
    """Return the slice width in microseconds: one hour, or less if the session has many shuffle partitions.

    A hot key can only be spread over all tasks if it has more slices than there are tasks. The
    30-second minimum limits a continuously active key to about two million boundary rows per year.
    """
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(30 * SECOND, min(HOUR, 200 * HOUR // partitions))


def with_slice(rows: DataFrame, output_col: str, width: int | None = None) -> DataFrame:
    """Add the index of the slice containing each row's ``time`` as ``output_col``."""
    return rows.withColumn(
        output_col, floor_div("time", width or slice_width(rows.sparkSession))
    )


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    output_col: str,
    value_col: str,
    width: int | None,
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order)
    sliced = with_slice(rows, "_slice", width).withColumns(
        {
            output_col: F.lag(value_col).over(slice_window),
            "_opens": F.lag("time").over(slice_window).isNull(),
            "_closes": F.lead("time").over(slice_window).isNull(),
        }
    )
    # Boundary rows share the null window partition; interior rows stay partitioned by slice and keep their result.
    boundary_window = Window.partitionBy(
        *keys, F.expr("if(_opens or _closes, null, _slice)")
    ).orderBy(order)
    neighbour = F.when(
        F.col("_opens"), F.lag(value_col).over(boundary_window)
    ).otherwise(F.col(output_col))
    return sliced.withColumn(output_col, neighbour).drop("_slice", "_opens", "_closes")


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    width: int | None = None,
) -> DataFrame:
    """Add ``value_col`` from the key's previous row (lag) as ``output_col``. ``time`` must be unique per key."""
    return _with_neighbour(rows, keys, F.asc("time"), output_col, value_col, width)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    width: int | None = None,
) -> DataFrame:
    """Add ``value_col`` from the key's next row (lead) as ``output_col``. ``time`` must be unique per key."""
    return _with_neighbour(rows, keys, F.desc("time"), output_col, value_col, width)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
    upcoming: Mapping[str, str] | None = None,
    ties: Sequence[str] = (),
    width: int | None = None,
) -> DataFrame:
    """Add running aggregates per key, ordered by ``time`` and then the tie-breaker columns in ``ties``.

    Each mapping goes from an output column to its source column, and excludes the current row:
    ``sums`` totals the preceding values (0 if none), ``latest`` takes the last preceding non-null
    value, and ``upcoming`` takes the first following non-null value.
    """
    sums, latest, upcoming = sums or {}, latest or {}, upcoming or {}
    sources = {**sums, **latest, **upcoming}
    order = ["time", *ties]

    def build_window_exprs(
        partition_col: Column, inputs: Mapping[str, str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*keys, partition_col)
        preceding = window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{
                name: F.coalesce(F.sum(inputs[name]).over(preceding), F.lit(0))
                for name in sums
            },
            **{
                name: F.last(inputs[name], ignorenulls=True).over(preceding)
                for name in latest
            },
            **{
                name: F.expr(f"lead({inputs[name]}) ignore nulls").over(
                    window.orderBy(*order)
                )
                for name in upcoming
            },
        }

    def combine(name: str, in_slice: Column, cross_slice: Column) -> Column:
        return (
            F.coalesce(in_slice, F.lit(0)) + cross_slice
            if name in sums
            else F.coalesce(in_slice, cross_slice)
        )

    # First pass: compute results within each slice. The last row also holds the aggregates for the whole slice.
    ordered_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    cumulative = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    sliced = with_slice(rows, "_slice", width).withColumns(
        {
            **build_window_exprs(F.col("_slice"), sources),
            **{
                f"_{name}": F.sum(source).over(cumulative)
                for name, source in sums.items()
            },
            **{
                f"_{name}": F.last(source, ignorenulls=True).over(cumulative)
                for name, source in latest.items()
            },
            **{
                f"_{name}": F.first(source, ignorenulls=True).over(cumulative)
                for name, source in upcoming.items()
            },
            "_lane": F.lead("_slice").over(ordered_window),
        }
    )

    # Second pass: aggregate across slices using their last rows, the only rows where _lane is null.
    is_last = F.col("_lane").isNull()
    cross_slice_exprs = build_window_exprs(
        F.col("_lane"), {name: f"_{name}" for name in sources}
    )
    aggregated = sliced.withColumns(
        {
            f"_{name}": F.when(is_last, value)
            for name, value in cross_slice_exprs.items()
        }
    )

    # Third pass: propagate the cross-slice results from each last row to the rest of its slice.
    slice_window = Window.partitionBy(*keys, "_slice")
    results = {
        name: combine(
            name, F.col(name), F.first(f"_{name}", ignorenulls=True).over(slice_window)
        )
        for name in sources
    }
    return aggregated.withColumns(results).drop(
        "_slice", "_lane", *(f"_{name}" for name in sources)
    )


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
    upcoming: Mapping[str, str] | None = None,
) -> DataFrame:
    """Enrich each probe row with aggregates of its key's events as of the probe's ``time``.

    ``sums`` and ``latest`` use events strictly before that time, and ``upcoming`` uses events at or
    after it; see :func:`with_running`. Wrap a value in a struct if its nulls should not be skipped.
    """
    merged = probes.withColumn("_is_event", F.lit(False)).unionByName(
        events.withColumn("_is_event", F.lit(True)), allowMissingColumns=True
    )
    enriched = with_running(
        merged, keys, sums=sums, latest=latest, upcoming=upcoming, ties=["_is_event"]
    )
    return enriched.filter("not _is_event").select(
        *probes.columns, *(sums or ()), *(latest or ()), *(upcoming or ())
    )


def sum_within(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the sums of ``sum_cols`` over events with ``start <= time < end``. ``intervals`` must be distinct.

    Subtracting the running totals at the two endpoints avoids the row explosion of a range join, so
    intervals may overlap freely. An interval of zero or negative length gets 0.
    """
    endpoints = F.array(
        F.struct(start.alias("time"), F.lit(-1).alias("_sign")),
        F.struct(F.greatest(start, end).alias("time"), F.lit(1).alias("_sign")),
    )
    totals = asof_join(
        intervals.select("*", F.inline(endpoints)),
        events,
        keys,
        sums={f"{name}_before": name for name in sum_cols},
    )
    return totals.groupBy(*intervals.columns).agg(
        *(F.expr(f"sum(_sign * {name}_before) as {name}") for name in sum_cols)
    )
