"""Estimate spent and remaining hours for the days when changes to them were not reliably logged.

Spent hours come from the work log. Remaining hours start from the known value closest in time to
the end of the day, and are adjusted for the work logged in between. Known values are the new
value of the previous change, the old value of the next change, and the current value.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.parsing import signed_number
from ticketloom.functions.times import (
    HOUR,
    SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_end_micros,
    days_since_epoch,
    epoch_day,
    floor_div,
    to_epoch_micros,
)
from ticketloom.plans.changes import filter_tickets_approx
from ticketloom.sources.tracker import Tracker

FIELD = "remaininghours"


def _hourly_activity(tracker: Tracker, until: date, as_of_seconds: int) -> DataFrame:
    """Aggregate the first change, last change and logged work per ticket and hour.

    The row with a null hour holds the ticket's creation day and current value.
    Tickets created after ``until`` need no estimate, so their rows are filtered out before any shuffle.
    Work is pre-aggregated per second, which limits each hour's array to 3,600 entries.
    """
    eligible_tickets = tracker.tickets.filter(F.col("time") < day_end_micros(until))
    tracker = filter_tickets_approx(
        tracker, eligible_tickets, ["ticket_change", "ticket_time", "ticket_custom"]
    )
    changes = tracker.changes.filter(F.col("field") == FIELD).select(
        "ticket",
        floor_div("time", HOUR).alias("hour"),
        F.struct("time", signed_number("oldvalue").alias("hours")).alias("old"),
        F.struct("time", signed_number("newvalue").alias("hours")).alias("new"),
    )
    work = (
        tracker.work.filter("seconds_worked is not null")
        .groupBy("ticket", "time_started")
        .agg(
            F.expr(
                "struct(time_started as started, sum(seconds_worked) as seconds) as entry"
            )
        )
        .select(
            "ticket", floor_div("time_started", SECONDS_PER_HOUR).alias("hour"), "entry"
        )
    )
    current = tracker.custom.filter(F.col("name") == FIELD).select(
        "ticket", signed_number("value").alias("current")
    )
    creation_days = eligible_tickets.select(
        F.col("id").alias("ticket"), epoch_day("time").alias("created")
    )
    combined = changes
    for df in (work, current, creation_days):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("ticket", "hour").agg(
        F.expr("min(old) as first_change"),
        F.expr("max(new) as last_change"),
        F.expr("collect_list(entry) as entries"),
        F.expr("sum(entry.seconds) as seconds"),
        F.expr(
            f"sum(if(entry.started < {as_of_seconds}, entry.seconds, 0)) as seconds_to_date"
        ),
        F.expr("max(current) as current"),
        F.expr("max(created) as created"),
    )


def _known_value(change: str) -> Column:
    """Convert a change to a struct of (epoch second, hours, seconds of work logged before that second)."""
    second = f"({change}.time - pmod({change}.time, {SECOND})) div {SECOND}"
    logged = f"""aggregate(entries, coalesce(logged, 0),
                           (total, entry) -> total - if(entry.started >= {second}, entry.seconds, 0))"""
    return F.expr(
        f"if({change} is null, null, struct({second} as second, {change}.hours, {logged} as logged))"
    )


def _spans_between_activity(
    activity: DataFrame, until: date, as_of_seconds: int
) -> DataFrame:
    """Return the day spans between a ticket's active hours, within which the estimate's inputs are constant.

    ``logged`` is the cumulative seconds of work, ``behind`` and ``ahead`` are the previous and next
    known values, and ``unchanged`` is true if there is no earlier change.
    """
    ticket_window = Window.partitionBy("ticket").orderBy("hour")
    running_window = ticket_window.rowsBetween(Window.unboundedPreceding, 0)
    unbounded_window = ticket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hourly_state = (
        activity.withColumns(
            {
                "day": floor_div("hour", 24),
                "logged": F.sum("seconds").over(running_window),
            }
        )
        .withColumns(
            {name: _known_value(name) for name in ("first_change", "last_change")}
        )
        .select(
            "ticket",
            "day",
            "logged",
            F.lead("day").over(ticket_window).alias("next_day"),
            F.first("created").over(running_window).alias("created"),
            F.first("current").over(running_window).alias("current"),
            F.sum("seconds_to_date").over(unbounded_window).alias("logged_to_date"),
            F.last("last_change", ignorenulls=True)
            .over(running_window)
            .alias("previous"),
            F.expr("lead(first_change) ignore nulls").over(ticket_window).alias("next"),
        )
        .filter("created is not null")
    )
    current_value = f"struct({as_of_seconds}L as second, current as hours, logged_to_date as logged)"
    return hourly_state.selectExpr(
        "ticket as id",
        "greatest(day, created) as first_day",
        f"least(next_day - 1, {days_since_epoch(until)}) as last_day",
        "logged",
        "previous is null as unchanged",
        "if(previous.hours is null, null, previous) as behind",
        f"least(if(next.hours is null, null, next), if(current is null, null, {current_value})) as ahead",
    ).filter("first_day <= last_day")


def _adjust_for_logged_work(known_col: str) -> str:
    """Return SQL that adjusts a known value for the work logged between its timestamp and the end of the day."""
    return f"{known_col}.hours + ({known_col}.logged - coalesce(logged, 0)) / {SECONDS_PER_HOUR}"


def estimated_hours(tracker: Tracker, until: date, as_of: datetime) -> DataFrame:
    """Return spans of (id, totalhours, remaininghours) from each ticket's creation through ``until``.

    Between two active hours the previous and next known values are constant, and the nearest one
    switches once, at their midpoint. Each interval therefore yields up to two spans, with no per-day rows.
    A non-numeric known value is skipped without searching past it. The estimate is 0 if no known
    value remains, or if the nearest is a 0 with no earlier change.
    """
    as_of_seconds = to_epoch_micros(as_of) // SECOND
    split_day = F.expr(
        f"""case when behind is null then first_day - 1
                 when ahead is null then last_day
                 else floor((behind.second + ahead.second) / {2 * SECONDS_PER_DAY}) - 1 end"""
    )
    split_spans_sql = f"""inline(array(
        struct(int(first_day) as first_day, int(least(last_day, turn)) as last_day,
               {_adjust_for_logged_work("behind")} as remaininghours),
        struct(int(greatest(first_day, turn + 1)) as first_day, int(last_day) as last_day,
               if(ahead is null or (ahead.hours = 0 and unchanged), 0d, {_adjust_for_logged_work("ahead")}) as remaininghours)))"""
    return (
        _spans_between_activity(
            _hourly_activity(tracker, until, as_of_seconds), until, as_of_seconds
        )
        .withColumn("turn", split_day)
        .selectExpr("id", f"logged / {SECONDS_PER_HOUR} as totalhours", split_spans_sql)
        .filter("first_day <= last_day")
    )
