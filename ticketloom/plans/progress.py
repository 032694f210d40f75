"""Daily reports on milestone progress and owner workload."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.times import last_finished_day, utc_date
from ticketloom.operators.spans import daily_totals
from ticketloom.plans.changes import filter_tickets_approx
from ticketloom.plans.history import HistoryLayout, field_spans, history_spans
from ticketloom.plans.people import user_settings
from ticketloom.sources.tracker import Tracker

BURNDOWN_FIELDS = ("milestone", "resolution", "remaininghours")


def _release_ticket_ids(tracker: Tracker, prefix: str) -> DataFrame:
    milestone_changes = tracker.changes.filter(F.col("field") == "milestone").filter(
        F.col("oldvalue").startswith(prefix) | F.col("newvalue").startswith(prefix)
    )
    current_tickets = tracker.tickets.filter(F.col("milestone").startswith(prefix))
    return current_tickets.select("id").union(milestone_changes.select("ticket"))


def burndown(tracker: Tracker, as_of: datetime, prefix: str) -> DataFrame:
    """Return the daily remaining hours of unresolved tickets in milestones starting with ``prefix``, sorted by day.

    An approximate prefilter skips almost all tickets that never had a matching milestone. False
    positives are replayed but do not affect the result.
    """
    layout = HistoryLayout(BURNDOWN_FIELDS)
    release_tracker = filter_tickets_approx(
        tracker, _release_ticket_ids(tracker, prefix), ["ticket", *layout.tables]
    )
    spans = history_spans(release_tracker, as_of, layout)
    unresolved = spans.filter(
        F.col("milestone").startswith(prefix) & F.isnull("resolution")
    )
    return daily_totals(unresolved, [], {"remaining": F.col("remaininghours")}).orderBy(
        "day"
    )


def burndown_trend(tracker: Tracker, as_of: datetime, days: int = 14) -> DataFrame:
    """Fit a line to each milestone's remaining hours over the last ``days`` and extrapolate it to zero.

    The least-squares slope is a weighted sum of the daily totals, so a day on which a milestone had
    no unresolved ticket counts as 0 without needing a row.
    """
    if days < 2:
        raise ValueError("a trend needs at least two days")
    last_day = last_finished_day(as_of)
    layout = HistoryLayout(BURNDOWN_FIELDS, estimate_before=None)
    spans = history_spans(
        tracker, as_of, layout, since=last_day - timedelta(days=days - 1)
    )
    totals = daily_totals(
        spans.filter("resolution is null"),
        ["milestone"],
        {"hours": F.expr("coalesce(remaininghours, 0)")},
    )
    centered_day = F.datediff("day", F.lit(last_day)) + (days - 1) / 2
    sum_of_squares = days * (days**2 - 1) / 12
    return (
        totals.groupBy("milestone")
        .agg(
            F.round(
                F.max(F.when(F.col("day") == F.lit(last_day), F.col("hours"))), 6
            ).alias("remaining"),
            F.round(F.sum(centered_day * F.col("hours")) / sum_of_squares, 6).alias(
                "slope"
            ),
        )
        .filter("remaining is not null")
        .withColumn(
            "days_to_zero",
            F.expr("if(remaining > 0 and slope < 0, -remaining / slope, null)"),
        )
    )


def burnup(tracker: Tracker, as_of: datetime) -> DataFrame:
    """Return total and closed ticket counts and effort per day and milestone."""
    spans = field_spans(
        tracker, as_of, ["milestone", "type", "status", "effort"]
    ).fillna(0.0, ["effort"])
    measures = {
        "tickets": F.lit(1),
        "closed_tickets": F.col("isclosed"),
        "effort": F.col("effort"),
        "closed_effort": F.expr("if(isclosed = 1, effort, 0)"),
    }
    return daily_totals(spans, ["milestone"], measures)


def status_flow(tracker: Tracker, as_of: datetime) -> DataFrame:
    """Return the ticket count per day, milestone and status, with its share of the milestone total."""
    keys = ["milestone", "status"]
    counts = daily_totals(
        field_spans(tracker, as_of, keys), keys, {"tickets": F.lit(1)}
    )
    return counts.withColumn(
        "share",
        F.col("tickets")
        / F.sum("tickets").over(Window.partitionBy("day", "milestone")),
    )


def scope_changes(tracker: Tracker, as_of: datetime) -> DataFrame:
    """Count the tickets created, moved in and moved out per day and milestone, with a running net total."""
    previous_milestone = F.lag(F.struct("milestone")).over(
        Window.partitionBy("id").orderBy("first_day")
    )
    events = (
        field_spans(tracker, as_of, ["milestone"])
        .withColumn("before", previous_milestone)
        .filter("before is null or before.milestone is distinct from milestone")
        .selectExpr(
            "date_from_unix_date(first_day) as day",
            """stack(3, milestone, 'created', before is null,
                        milestone, 'moved_in', before is not null,
                        before.milestone, 'moved_out', before is not null) as (milestone, kind, happened)""",
        )
        .filter("happened")
    )
    counts = events.groupBy("day", "milestone").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(kind)
            for kind in ("created", "moved_in", "moved_out")
        )
    )
    running_window = Window.partitionBy("milestone").orderBy("day")
    return counts.withColumn(
        "tickets", F.expr("sum(created + moved_in - moved_out)").over(running_window)
    )


def owner_workload(tracker: Tracker, as_of: datetime) -> DataFrame:
    """Return the count, remaining hours and maximum age of open tickets per day and owner."""
    spans = field_spans(
        tracker, as_of, ["owner", "type", "status", "remaininghours"]
    ).filter("isclosed = 0")
    totals = daily_totals(
        spans,
        ["owner"],
        sums={
            "open_tickets": F.lit(1),
            "remaininghours": F.expr("coalesce(remaininghours, 0)"),
        },
        minima={"oldest": utc_date(F.unix_micros("time"))},
    )
    owner_names = user_settings(tracker, ["name"]).selectExpr(
        "sid as owner", "name as owner_name"
    )
    return totals.join(owner_names, "owner", "left").selectExpr(
        "day",
        "owner",
        "owner_name",
        "open_tickets",
        "remaininghours",
        "datediff(day, oldest) as oldest_days",
    )
