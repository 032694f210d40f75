"""Reports on the ticket link graph: subtasks, duplicates and blockers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.graph import (
    connected_components,
    descendant_totals,
    nearest_roots,
)
from ticketloom.operators.lookup import lookup
from ticketloom.plans.closed import open_tickets, with_closed_flag
from ticketloom.plans.fields import with_hours
from ticketloom.session import materialize
from ticketloom.sources.tracker import Tracker


def links_among(tickets: DataFrame, tracker: Tracker, link_type: str) -> DataFrame:
    """Return the distinct links of ``link_type`` with both endpoints in ``tickets``, excluding self-loops."""
    links = tracker.links.filter(F.col("type") == link_type).filter(
        "source != destination"
    )
    links = links.select("source", "destination").distinct()
    for join_key, other_key in (("source", "destination"), ("destination", "source")):
        links = lookup(
            links,
            tickets.selectExpr(f"id as {join_key}"),
            [join_key],
            "left_semi",
            spread_by=[other_key],
        )
    return links


def subtask_totals(tracker: Tracker) -> DataFrame:
    """Sum the hours of each parent and all its descendants, counting each ticket once."""
    links = materialize(links_among(tracker.tickets, tracker, "parent"))
    return descendant_totals(links, with_hours(tracker.tickets.select("id"), tracker))


def duplicate_groups(tracker: Tracker) -> DataFrame:
    """Return each ticket that has a duplicate link, with the ID and totals of its connected component."""
    groups = connected_components(links_among(tracker.tickets, tracker, "duplicates"))
    totals = (
        groups.join(with_closed_flag(tracker.tickets, tracker), "id")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            F.expr("count_if(not closed) as open_tickets"),
            F.count_distinct("reporter").alias("reporters"),
        )
    )
    members = lookup(
        groups, materialize(totals), ["group_id"], "inner", spread_by=["id"]
    )
    return members.select("id", *totals.columns)


def blocked_tickets(tracker: Tracker) -> DataFrame:
    """Return each blocked open ticket with the nearest unblocked ticket in its chain of open blockers."""
    links = materialize(links_among(open_tickets(tracker), tracker, "blocks"))
    blocker_counts = links.groupBy(F.col("destination").alias("id")).agg(
        F.count("*").alias("blockers")
    )
    return blocker_counts.join(
        nearest_roots(links).withColumnRenamed("root", "nearest_free"), "id", "left"
    )
