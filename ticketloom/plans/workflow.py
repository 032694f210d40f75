"""Ticket workflow metrics: transitions, status paths, closings and lead times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.times import DAY, MILLIS_PER_HOUR, epoch_millis, week_start
from ticketloom.operators.lookup import lookup
from ticketloom.operators.ranking import exact_percentiles
from ticketloom.plans.closed import with_closed_flag
from ticketloom.plans.current import with_last_change
from ticketloom.plans.stays import status_changes, status_transitions
from ticketloom.session import materialize
from ticketloom.sources.tracker import Tracker

UNKNOWN_STATUS = "?"


def transition_matrix(tracker: Tracker) -> DataFrame:
    """Return the frequency of each status transition and the average time before it, per ticket type."""
    start_millis = epoch_millis("began")
    per_ticket = (
        status_transitions(tracker, "oldvalue", "newvalue")
        .groupBy(F.col("ticket").alias("id"), "oldvalue", "newvalue")
        .agg(
            F.count("*").alias("moves"),
            F.sum(epoch_millis("time") - F.coalesce(start_millis, F.lit(0))).alias(
                "millis"
            ),
            F.expr("bool_or(began is null) as from_creation"),
        )
    )
    duration_millis = F.col("millis") - F.when(
        F.col("from_creation"), epoch_millis("time")
    ).otherwise(0)
    matrix = (
        per_ticket.join(tracker.tickets, "id")
        .groupBy(
            "type",
            F.col("oldvalue").alias("from_status"),
            F.col("newvalue").alias("to_status"),
        )
        .agg(
            F.sum("moves").alias("transitions"),
            F.count("*").alias("tickets"),
            (
                F.sum(duration_millis.cast("double")) / F.sum("moves") / MILLIS_PER_HOUR
            ).alias("avg_hours"),
        )
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("type", "from_status")
    )
    return matrix.withColumn("share", F.col("transitions") / outgoing_total)


def status_paths(tracker: Tracker) -> DataFrame:
    """Count the tickets per type and status path, and how many of them revisited a status.

    A path lists statuses in order of first visit. Visits are aggregated to one row per status
    before ``collect_list``, so the array size is bounded by the path length.
    """
    visits = (
        status_changes(tracker.changes, "oldvalue", "newvalue")
        .fillna(UNKNOWN_STATUS, ["oldvalue", "newvalue"])
        .groupBy(F.col("ticket").alias("id"), "newvalue")
        .agg(
            F.expr("min(struct(time, oldvalue, newvalue)) as first"),
            F.count("*").alias("changes"),
        )
    )
    per_ticket = visits.groupBy("id").agg(
        F.expr("sort_array(collect_list(first)) as firsts"),
        F.sum("changes").alias("changes"),
    )
    status_path = F.expr(
        f"""if(firsts is null, array(coalesce(status, '{UNKNOWN_STATUS}')),
               array_distinct(array_prepend(firsts.newvalue, firsts[0].oldvalue)))"""
    )
    return (
        tracker.tickets.join(per_ticket, "id", "left")
        .withColumn("route", status_path)
        .groupBy("type", F.array_join("route", ">").alias("path"))
        .agg(
            F.count("*").alias("tickets"),
            F.expr("count_if(changes >= size(route)) as reworked_tickets"),
            F.expr("coalesce(sum(changes), 0) as status_changes"),
        )
    )


def _closings_and_reopenings(transitions: DataFrame, tracker: Tracker) -> DataFrame:
    """Filter ``transitions`` to closings (``closes`` is true) and reopenings (``closes`` is false)."""
    flagged = with_closed_flag(
        with_closed_flag(transitions, tracker, "oldvalue", "was_closed"),
        tracker,
        "newvalue",
        "closes",
    )
    return flagged.filter("closes != was_closed")


def weekly_balance(tracker: Tracker) -> DataFrame:
    """Count the tickets opened, closed and reopened per component and week, with a running balance."""
    week = week_start("time").alias("week_start")
    transition_counts = (
        status_changes(tracker.changes, "oldvalue", "newvalue")
        .groupBy(F.col("ticket").alias("id"), week, "oldvalue", "newvalue")
        .count()
        .join(tracker.tickets.select("id", "type", "component"), "id")
    )
    events = _closings_and_reopenings(transition_counts, tracker).selectExpr(
        "component",
        "week_start",
        "if(closes, 'closings', 'reopenings') as kind",
        "count",
    )
    creations = tracker.tickets.select(
        "component", week, F.lit("opened").alias("kind"), F.lit(1).alias("count")
    )
    agg_exprs = [
        F.expr(f"sum(if(kind = '{kind}', count, 0)) as {kind}")
        for kind in ("opened", "closings", "reopenings")
    ]
    weekly_counts = (
        events.unionByName(creations).groupBy("component", "week_start").agg(*agg_exprs)
    )
    cumulative_window = Window.partitionBy("component").orderBy("week_start")
    return weekly_counts.withColumn(
        "balance", F.expr("sum(opened + reopenings - closings)").over(cumulative_window)
    )


def reopenings(tracker: Tracker) -> DataFrame:
    """Return the count and rate of closed tickets that were later reopened, per component and type."""
    tickets = tracker.tickets.selectExpr("id as ticket", "type", "component")
    changes = status_changes(tracker.changes, "oldvalue", "newvalue")
    enriched = lookup(
        changes,
        tickets,
        ["ticket"],
        "inner",
        spread_by=["time"],
        counted_in=tracker.changes,
    )
    events = materialize(
        _closings_and_reopenings(enriched, tracker).drop(
            "oldvalue", "newvalue", "was_closed"
        )
    )
    first_closings = (
        events.filter("closes")
        .groupBy("ticket")
        .agg(F.min("time").alias("first_closing"))
    )
    return (
        lookup(events, first_closings, ["ticket"], "inner", spread_by=["time"])
        .groupBy("component", "type", "ticket")
        .agg(F.expr("count_if(not closes and time > first_closing) as returns"))
        .groupBy("component", "type")
        .agg(
            F.count("*").alias("closed_tickets"),
            F.expr("count_if(returns > 0) as reopened_tickets"),
            F.sum("returns").alias("reopenings"),
        )
        .withColumn("reopen_rate", F.expr("reopened_tickets / closed_tickets"))
    )


def lead_times(tracker: Tracker) -> DataFrame:
    """Return exact lead time statistics per type and priority, in days from creation to the latest resolution."""
    resolved = with_last_change(
        tracker.tickets.filter("resolution != ''"), tracker, "resolution", "resolved"
    )
    durations = materialize(
        resolved.filter("resolved is not null").selectExpr(
            "struct(type, priority) as class", "resolved - time as lead"
        )
    )
    stats = durations.groupBy("class").agg(
        F.count("*").alias("tickets"),
        F.avg("lead").alias("avg"),
        F.max("lead").alias("max"),
    )
    percentiles = exact_percentiles(durations, "class", "lead", {"p50": 50, "p90": 90})
    return stats.join(percentiles, "class").selectExpr(
        "class.*",
        "tickets",
        *(f"{name} / {DAY} as {name}_days" for name in ("avg", "p50", "p90", "max")),
    )
