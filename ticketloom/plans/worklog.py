"""Work log analysis by day, status stay, estimate and milestone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.columns import quoted
from ticketloom.functions.times import (
    MILLISECOND,
    SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_end_micros,
    days_since_epoch,
    epoch_day,
    floor_div,
    last_finished_day,
    utc_date,
)
from ticketloom.operators.spans import explode_days
from ticketloom.operators.timeline import asof_join, sum_within
from ticketloom.plans.changes import deduplicate_changes
from ticketloom.plans.fields import current_values, with_hours
from ticketloom.plans.stays import stays
from ticketloom.sources.tracker import Tracker


def work_totals(work_log: DataFrame, *keys: str) -> DataFrame:
    """Count ``entries`` and sum ``seconds_worked`` grouped by ``keys``, treating null seconds as 0."""
    return work_log.groupBy(*keys).agg(
        F.count("*").alias("entries"),
        F.expr("coalesce(sum(seconds_worked), 0) as seconds_worked"),
    )


def _work_by_start_time(tracker: Tracker) -> DataFrame:
    """Aggregate work by ticket and start time, adding ``time`` in microseconds to match the change log."""
    return work_totals(tracker.work, "ticket", "time_started").withColumn(
        "time", F.col("time_started") * SECOND
    )


def cumulative_hours(tracker: Tracker, as_of: datetime) -> DataFrame:
    """Return each ticket's cumulative logged hours at the end of each day; null until the first entry."""
    end_date = last_finished_day(as_of)
    daily_totals = (
        tracker.work.filter(F.col("time_started") < day_end_micros(end_date) // SECOND)
        .groupBy(
            F.col("ticket").alias("id"),
            floor_div("time_started", SECONDS_PER_DAY).cast("int").alias("day"),
        )
        .agg(F.sum("seconds_worked").alias("seconds"))
    )
    creation_rows = tracker.tickets.select("id", epoch_day("time").alias("created"))
    ticket_window = Window.partitionBy("id").orderBy("day")
    cumulative_window = ticket_window.rowsBetween(Window.unboundedPreceding, 0)
    creation_day = F.first("created").over(cumulative_window)
    spans = daily_totals.unionByName(creation_rows, allowMissingColumns=True).select(
        "id",
        F.when(creation_day.isNotNull(), F.greatest("day", creation_day)).alias(
            "first_day"
        ),
        F.least(
            F.lead("day").over(ticket_window) - 1, F.lit(days_since_epoch(end_date))
        ).alias("last_day"),
        (F.sum("seconds").over(cumulative_window) / SECONDS_PER_HOUR).alias(
            "totalhours"
        ),
    )
    return explode_days(spans.filter("first_day <= last_day")).select(
        "id", "day", "totalhours"
    )


def values_around_work(tracker: Tracker, field: str = "remaininghours") -> DataFrame:
    """For each work start time, return the previous ``field`` change's new value and the next one's old value."""
    changes = deduplicate_changes(tracker.changes, [field]).selectExpr(
        "ticket",
        "time",
        "struct(time, newvalue as value) as new",
        "struct(time, oldvalue as value) as old",
    )
    work_starts = _work_by_start_time(tracker)
    joined = asof_join(
        work_starts,
        changes,
        ["ticket"],
        latest={"previous": "new"},
        upcoming={"next": "old"},
    )
    return joined.selectExpr(
        *("ticket", "time_started", "entries"),
        "timestamp_micros(previous.time) as previous_time",
        "previous.value as previous_value",
        "timestamp_micros(next.time) as next_time",
        "next.value as next_value",
    )


def work_per_stay(tracker: Tracker, as_of: datetime) -> DataFrame:
    """Return the entry count and total seconds of work that started during each stay in a status."""
    intervals = stays(tracker, as_of).select(
        "ticket", "seq", "status", "startdate", "enddate"
    )
    start, end = (F.col(name) * MILLISECOND for name in ("startdate", "enddate"))
    totals = sum_within(
        intervals,
        _work_by_start_time(tracker),
        ["ticket"],
        start,
        end,
        ["entries", "seconds_worked"],
    )
    return totals.drop("startdate", "enddate")


def monthly_bookings(
    tracker: Tracker, fields: Sequence[str] = ("milestone", "component")
) -> DataFrame:
    """Aggregate work by month and by the values of ``fields`` as of the work's start time."""
    field_indices = range(len(fields))
    changes = deduplicate_changes(tracker.changes, fields).select(
        "ticket",
        "time",
        *(
            F.when(
                F.col("field") == name, F.expr(f"struct({prefix}value as value)")
            ).alias(f"{prefix}_{i}")
            for i, name in enumerate(fields)
            for prefix in ("old", "new")
        ),
    )
    joined = asof_join(
        _work_by_start_time(tracker),
        changes,
        ["ticket"],
        latest={f"before_{i}": f"new_{i}" for i in field_indices},
        upcoming={f"after_{i}": f"old_{i}" for i in field_indices},
    )
    # A field has a logged value for all of a ticket's work or none, so the fallback below never merges its groups.
    per_ticket = joined.groupBy(
        F.col("ticket").alias("id"),
        F.trunc(utc_date("time"), "month").alias("month_start"),
        *(
            F.expr(f"coalesce(before_{i}, after_{i}) as logged_{i}")
            for i in field_indices
        ),
    ).agg(F.sum("entries").alias("entries"), F.sum("seconds_worked").alias("seconds"))
    field_values = [
        F.expr(
            f"if(logged_{i} is null, {quoted(name)}, logged_{i}.value) as {quoted(name)}"
        )
        for i, name in enumerate(fields)
    ]
    return (
        per_ticket.join(current_values(tracker, fields), "id")
        .groupBy("month_start", *field_values)
        .agg(
            F.sum("entries").alias("entries"),
            F.count("*").alias("tickets"),
            (F.sum("seconds") / SECONDS_PER_HOUR).alias("hours"),
        )
    )


def spent_hours_mismatches(tracker: Tracker, tolerance_seconds: int = 60) -> DataFrame:
    """Return the tickets whose recorded spent hours and work log differ by more than ``tolerance_seconds``.

    A total in seconds that overflows a 64-bit integer becomes null, and its ticket is always included.
    """
    logged_totals = tracker.work.groupBy(F.col("ticket").alias("id")).agg(
        F.count("*").alias("entries"),
        F.expr("sum(cast(seconds_worked as decimal(28))) as seconds"),
    )
    return (
        with_hours(tracker.tickets, tracker, ["totalhours"])
        .join(logged_totals, "id", "left")
        .selectExpr(
            "id",
            f"try_cast(round(totalhours * {SECONDS_PER_HOUR}) as bigint) as recorded_seconds",
            "try_cast(coalesce(seconds, 0) as bigint) as logged_seconds",
            "coalesce(entries, 0) as entries",
        )
        .withColumn(
            "difference_seconds", F.try_subtract("recorded_seconds", "logged_seconds")
        )
        .filter(
            f"(difference_seconds between {-tolerance_seconds} and {tolerance_seconds}) is not true"
        )
    )
