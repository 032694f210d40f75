"""Summary reports on the current state of tickets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.parsing import distinct_list_items, split_list
from ticketloom.functions.times import SECONDS_PER_DAY, age_seconds, to_utc
from ticketloom.operators.lookup import lookup
from ticketloom.plans.closed import open_tickets, with_closed_flag
from ticketloom.plans.current import with_custom_fields
from ticketloom.plans.fields import HOUR_FIELDS, FieldSpec, with_hours
from ticketloom.plans.people import user_settings
from ticketloom.session import materialize
from ticketloom.sources.tracker import Tracker


def overspend() -> Column:
    """Return the hours spent beyond the estimate, floored at zero."""
    return F.expr("greatest(totalhours - estimatedhours, 0d)")


def component_counts(tracker: Tracker) -> DataFrame:
    """Count tickets per component, including tickets with no component."""
    return tracker.tickets.groupBy("component").count().select("count", "component")


def pie_slices(
    tracker: Tracker,
    chart_cols: Sequence[str] = ("status", "type", "priority", "component"),
) -> DataFrame:
    """Compute pie chart slices and angles over all tickets for each of ``chart_cols``, ranked largest first."""
    counts = (
        tracker.tickets.unpivot([], list(chart_cols), "chart", "label")
        .groupBy("chart", "label")
        .count()
    )
    chart_window = Window.partitionBy("chart")
    ordered_window = chart_window.orderBy(F.desc("count"), F.asc_nulls_last("label"))
    total = F.sum("count").over(chart_window)
    running_total = F.sum("count").over(ordered_window)
    return counts.select(
        "chart",
        F.row_number().over(ordered_window).alias("slice"),
        "label",
        F.col("count").alias("tickets"),
        (F.col("count") / total).alias("share"),
        (360 * (running_total - F.col("count")) / total).alias("start_angle"),
        (360 * running_total / total).alias("end_angle"),
    )


def tickets_with_pie_slices(tracker: Tracker, chart_col: str = "status") -> DataFrame:
    """Return every ticket with the metrics of its slice in the pie chart for ``chart_col``."""
    # Wrap the label in a struct to make the join null-safe.
    slices = pie_slices(tracker, [chart_col]).selectExpr(
        "struct(label) as member",
        "slice",
        "tickets as slice_tickets",
        "share",
        "start_angle",
        "end_angle",
    )
    tickets = tracker.tickets.select(
        *dict.fromkeys(
            ["id", "summary", "type", "priority", "owner", "milestone", chart_col]
        ),
        F.struct(F.col(chart_col).alias("label")).alias("member"),
    )
    return lookup(
        tickets, materialize(slices), ["member"], "inner", spread_by=["id"]
    ).drop("member")


def ageing(
    tracker: Tracker, as_of: datetime, bands: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Count open tickets per priority and age band, with their remaining hours and overdue count."""
    fields = [
        FieldSpec("remaininghours", "text", "float"),
        FieldSpec("due_date", "date"),
    ]
    age = age_seconds("time", as_of)
    band = F.greatest(
        F.lit(0), *(F.when(age >= days * SECONDS_PER_DAY, days) for days in bands)
    )
    return (
        with_custom_fields(open_tickets(tracker), tracker, fields)
        .groupBy("priority", band.alias("age_band"))
        .agg(
            F.count("*").alias("tickets"),
            F.sum("remaininghours").alias("remaininghours"),
            F.count_if(F.col("due_date") < F.lit(to_utc(as_of).date())).alias(
                "overdue"
            ),
        )
    )


def overspend_by_milestone(tracker: Tracker) -> DataFrame:
    """Return the total hours and the most overspent ticket for each milestone.

    Underspend on one ticket never offsets overspend on another.
    """
    return (
        with_hours(tracker.tickets, tracker)
        .withColumn("overspend", overspend())
        .groupBy("milestone")
        .agg(
            F.count("*").alias("tickets"),
            F.expr("count_if(overspend > 0) as overspent_tickets"),
            *(F.sum(name).alias(name) for name in (*HOUR_FIELDS, "overspend")),
            F.expr(
                "min(if(overspend > 0, struct(-round(overspend, 6), id), null)).id as worst_ticket"
            ),
        )
    )


def totals_by_keyword(tracker: Tracker) -> DataFrame:
    """Tickets and hours per keyword. A ticket counts in full under each of its keywords."""
    return (
        with_hours(
            with_closed_flag(tracker.tickets, tracker),
            tracker,
            ["totalhours", "remaininghours"],
        )
        .withColumn("keyword", F.explode(distinct_list_items("keywords")))
        .groupBy("keyword")
        .agg(
            F.count("*").alias("tickets"),
            F.expr("count_if(not closed) as open_tickets"),
            F.sum("totalhours").alias("totalhours"),
            F.sum("remaininghours").alias("remaininghours"),
        )
    )


def watchers(tracker: Tracker) -> DataFrame:
    """Summarize the watched tickets of everyone on a cc list, including unknown users."""
    watcher_stats = (
        with_closed_flag(tracker.tickets, tracker)
        .withColumn("sid", F.explode(distinct_list_items("cc")))
        .groupBy("sid")
        .agg(
            F.count("*").alias("tickets"),
            F.expr("count_if(not closed) as open_tickets"),
            F.expr("min(if(closed, null, struct(time, id))).id as oldest_open"),
        )
    )
    return watcher_stats.join(
        user_settings(tracker, ["name", "email"]), "sid", "left"
    ).selectExpr(
        "sid as watcher", "name", "email", "tickets", "open_tickets", "oldest_open"
    )


def nested_tickets(tracker: Tracker) -> DataFrame:
    """Return each ticket with its keywords, watchers and custom values as array columns."""
    custom = tracker.custom.groupBy(F.col("ticket").alias("id")).agg(
        F.expr("sort_array(collect_list(struct(name, value))) as custom")
    )
    return tracker.tickets.join(custom, "id", "left").select(
        "id",
        "summary",
        split_list("keywords").alias("keywords"),
        split_list("cc").alias("cc"),
        F.expr("coalesce(custom, array()) as custom"),
    )
