"""Operators on spans: rows valid from ``first_day`` through ``last_day`` inclusive, in epoch days.

History is computed as spans and exploded into daily rows as late as possible, so shuffle size
scales with the number of changes rather than with tickets times days.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import quoted

DAYS_PER_WEEK = 7
ROW_COUNT_COLUMN = "_rows"

# Approximate limit on daily rows per writer task, so that the task can sort its spans in memory.
ROWS_PER_WRITER = 1_500_000

# Maximum number of days whose rows are interleaved within a writer task.
MAX_PERIOD_DAYS = 2 * DAYS_PER_WEEK

# Cost of opening a file, as the equivalent number of rows written.
_FILE_COST = 5_000

# Runs of up to 2 ** _RUN_BITS consecutive ids go to the same task, provided each task gets _RUNS_PER_WRITER runs.
_RUN_BITS = 6
_RUNS_PER_WRITER = 1_000

# A function that sorts within partitions, using the named column as the leading sort key.
Order = Callable[[DataFrame, str], DataFrame]


def explode_days(spans: DataFrame, date_col: str = "day") -> DataFrame:
    """Explode each span into one row per day, with the date in ``date_col``."""
    daily_df = spans.withColumn(
        date_col, F.expr("explode(sequence(first_day, last_day))")
    )
    return daily_df.withColumn(date_col, F.date_from_unix_date(date_col)).drop(
        "first_day", "last_day"
    )


def join_covering_spans(df: DataFrame, date_col: str, spans: DataFrame) -> DataFrame:
    """Join ``df`` on ``id`` to the spans that cover ``date_col``, without shuffling a row per span day.

    The range join uses 32-day blocks, so each row is compared with at most 32 spans.
    """
    day = F.unix_date(date_col)
    blocks = F.expr(
        "explode(sequence(shiftright(first_day, 5), shiftright(last_day, 5)))"
    )
    joined = df.withColumn("_block", F.shiftright(day, 5)).join(
        spans.withColumn("_block", blocks), ["id", "_block"]
    )
    return joined.filter(day.between(F.col("first_day"), F.col("last_day"))).drop(
        "_block", "first_day", "last_day"
    )


def _split_into_periods(spans: DataFrame, first_day: int, days: int) -> DataFrame:
    """Split spans into periods of length ``days``, indexed from ``first_day`` in the ``_period`` column."""
    periods = F.expr(
        f"explode(sequence((first_day - {first_day}) div {days}, (last_day - {first_day}) div {days}))"
    )
    start = (first_day + F.col("_period") * days).cast("int")
    clipped = {
        "first_day": F.greatest("first_day", start),
        "last_day": F.least("last_day", start + days - 1),
    }
    return spans.withColumn("_period", periods).withColumns(clipped)


def _writer_task_count(spans: DataFrame, row_count: int) -> int:
    """Return the number of tasks needed to write ``row_count`` rows, as a multiple of the core count."""
    cores = spans.sparkSession.sparkContext.defaultParallelism
    return cores * (row_count // (cores * ROWS_PER_WRITER) + 1)


def explode_days_clustered(
    spans: DataFrame,
    date_col: str,
    start_days: DataFrame,
    last_day: int,
    order: Order | None = None,
) -> DataFrame:
    """Explode spans like :func:`explode_days`, clustered for writing a table partitioned by day.

    Without a shuffle, every task would write a small file for every day, while repartitioning by day
    would shuffle the whole exploded table. Instead, spans are split into periods, and each task is
    assigned an equal, contiguous range of them: several small periods, or a subset of the tickets in
    a large one. A period is one week, or two if the table needs several tasks per core: its files are
    large anyway, and unchanged tickets are then shuffled half as often. Adjacent ids are colocated,
    so the deltas between ids and between creation times in a file do not grow with the task count.

    ``start_days`` holds the ``start_day`` of each ``id``, whose spans run from then through ``last_day``.
    It gives the size of each period without evaluating the spans. One count per day is collected.

    ``order`` sorts the spans of each period before they are exploded. A task then emits its periods in
    sequence, with each day's rows in that order, which avoids sorting the much larger daily output.
    """
    start_counts = dict(start_days.groupBy("start_day").count().collect())
    first_day = min([last_day, *start_counts])
    daily_row_counts = accumulate(
        start_counts.get(day, 0) for day in range(first_day, last_day + 1)
    )
    daily_costs = [row_count + _FILE_COST for row_count in daily_row_counts]
    total = sum(daily_costs)
    num_tasks = _writer_task_count(spans, total)
    days = (
        DAYS_PER_WEEK if num_tasks == _writer_task_count(spans, 0) else MAX_PERIOD_DAYS
    )

    period = F.col("_period")
    bounds = F.lit(
        [
            num_tasks * cost / total
            for cost in accumulate(map(sum, batched(daily_costs, days)), initial=0)
        ]
    )
    run_bits = min(
        _RUN_BITS, (total // (num_tasks * days * _RUNS_PER_WRITER) // 2).bit_length()
    )
    period_fraction = F.hash(F.shiftright("id", run_bits)) / 2**32 + 0.5
    partition_id = bounds[period] + period_fraction * (
        bounds[period + 1] - bounds[period]
    )

    split_spans = _split_into_periods(spans, first_day, days).repartitionById(
        num_tasks, partition_id.cast("int")
    )
    return explode_days(
        (order(split_spans, "_period") if order else split_spans).drop("_period"),
        date_col,
    )


def explode_days_range_partitioned(
    spans: DataFrame, date_col: str, order: Order
) -> DataFrame:
    """Explode spans like :func:`explode_days_clustered`, allowing arbitrary gaps and end days.

    ``spans`` is read three times, so materialize it first.
    """
    first_day, row_count = spans.selectExpr(
        "min(first_day)", "sum(last_day - first_day + 1)"
    ).first()
    split_spans = _split_into_periods(spans, first_day or 0, MAX_PERIOD_DAYS)
    partitioned = split_spans.repartitionByRange(
        _writer_task_count(spans, row_count or 0), "_period", "id"
    )
    return explode_days(order(partitioned, "_period").drop("_period"), date_col)


def collapse_to_spans(df: DataFrame, date_col: str) -> DataFrame:
    """Merge otherwise identical rows with consecutive dates into spans; the inverse of :func:`explode_days`.

    Days are aggregated into a bitmask before the shuffle, so a span covers at most 64 days.
    ``ROW_COUNT_COLUMN`` counts the input rows and exceeds the span's length if there were duplicates.
    Rows with a null ``date_col`` get null bounds.
    """
    keys = [quoted(column) for column in df.columns if column != date_col]
    day = f"unix_date({quoted(date_col)})"
    blocks = df.groupBy(*keys, F.expr(f"shiftright({day}, 6)").alias("_block")).agg(
        F.expr(f"bit_or(shiftleft(1L, {day} & 63)) as _days"),
        F.expr(f"min({day}) as _from"),
        F.expr(f"max({day}) as _to"),
        F.count("*").alias("_given"),
    )
    first_days, last_days = (
        f"filter(sequence(_from, _to), day -> getbit(_days & ~{shift}(_days, 1), day & 63) = 1)"
        for shift in ("shiftleft", "shiftrightunsigned")
    )
    with_last_days = blocks.selectExpr("*", f"{last_days} as _lasts")
    runs = with_last_days.selectExpr(
        "*", f"posexplode_outer({first_days}) as (_run, first_day)"
    )
    row_count = (
        "_lasts[_run] - first_day + 1 + if(_run = 0, _given - bit_count(_days), 0)"
    )
    return runs.selectExpr(
        *keys,
        "first_day",
        "_lasts[_run] as last_day",
        f"coalesce({row_count}, _given) as {ROW_COUNT_COLUMN}",
    )


def daily_totals(
    spans: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute sums and minima per ``keys`` and ``day`` over the spans that cover each day.

    Spans with the same keys and bounds are pre-aggregated before they are exploded, so the output
    size is bounded by the date range. No subtraction is used, so an extreme outlier cannot degrade
    the floating-point precision of later days.
    """
    measures = [(F.sum, name, value) for name, value in sums.items()]
    measures += [(F.min, name, value) for name, value in (minima or {}).items()]
    merged = spans.groupBy(*keys, "first_day", "last_day").agg(
        *(agg_fn(value).alias(name) for agg_fn, name, value in measures)
    )
    return (
        explode_days(merged)
        .groupBy("day", *keys)
        .agg(*(agg_fn(name).alias(name) for agg_fn, name, _ in measures))
    )
