"""Classify tickets as open or closed by type and status. Unknown combinations are treated as open."""

from pyspark.sql import DataFrame

from ticketloom.operators.lookup import broadcast_if_tiny
from ticketloom.sources.tracker import Tracker


def with_closed_flag(
    df: DataFrame, tracker: Tracker, status_col: str = "status", name: str = "closed"
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``status_col`` is a closed status for the row's ``type``."""
    closed = (
        tracker.table("closed_statuses")
        .distinct()
        .selectExpr("type", f"status as {status_col}", f"true as {name}")
    )
    return df.join(broadcast_if_tiny(closed), ["type", status_col], "left").fillna(
        False, [name]
    )


def open_tickets(tracker: Tracker) -> DataFrame:
    """Return the tickets whose current status is not closed."""
    return tracker.tickets.join(
        broadcast_if_tiny(tracker.table("closed_statuses")),
        ["type", "status"],
        "left_anti",
    )
