"""Publish the current view to the catalog for SQL users in other sessions."""

from collections.abc import Sequence

from ticketloom.functions.columns import quoted, quoted_name
from ticketloom.plans.current import VIEW_NAME, current_view
from ticketloom.plans.fields import FieldSpec
from ticketloom.sources.stored import StoredTable
from ticketloom.sources.tracker import Tracker


def publish_view(
    tracker: Tracker,
    path: str,
    name: str = VIEW_NAME,
    fields: Sequence[FieldSpec] = (),
    drop: bool = False,
) -> None:
    """Write the current view to ``path`` and create or replace the catalog view ``name`` over it.

    Files used by running queries remain available. ``drop`` drops the existing view first, along with
    any catalog metadata attached to it.
    """
    table = StoredTable(tracker.spark, path)
    table.replace(current_view(tracker, fields))
    (folder,) = table.folders()
    view = quoted_name(name)
    if drop:
        tracker.spark.sql(f"drop view if exists {view}")
    tracker.spark.sql(
        f"create or replace view {view} as select * from parquet.{quoted(folder)}"
    )
