"""Hierarchies and measures for the current-ticket and ticket-history cubes.

Hierarchies can be combined freely, for example ``[monthly("time"), members("severity")]``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.parsing import version_parts
from ticketloom.functions.times import CALENDAR_PARTS, utc_date
from ticketloom.operators.cubes import Hierarchy, hierarchy_levels, subtotals
from ticketloom.operators.spans import daily_totals
from ticketloom.plans.current import TIME_COLUMNS, with_last_change
from ticketloom.plans.fields import (
    HOUR_FIELDS,
    TRACKED_FIELDS,
    current_values,
    with_hours,
)
from ticketloom.plans.history import field_spans
from ticketloom.plans.people import QUALITY_CONTACT
from ticketloom.sources.tracker import Tracker

# Dimensions with a single-level hierarchy.
FLAT_DIMENSIONS = (
    "type",
    "component",
    "owner",
    "reporter",
    QUALITY_CONTACT,
    "severity",
    "priority",
    "version",
    "resolvedinversion",
    "milestone",
    "status",
    "resolution",
)


def members(name: str) -> Hierarchy:
    """Return a single-level hierarchy over the raw values of column ``name``."""
    return Hierarchy(name, {name: F.col(name)})


def versions(name: str) -> Hierarchy:
    """Return a version hierarchy: major, minor and point as integers, then patch as a string."""
    *numeric_parts, patch = version_parts(name).items()
    return Hierarchy(
        name,
        dict(
            [*((level, part.try_cast("int")) for level, part in numeric_parts), patch]
        ),
    )


def _calendar_hierarchy(name: str, date_col: Column, parts: Sequence[str]) -> Hierarchy:
    return Hierarchy(
        name, {f"{name}_{part}": CALENDAR_PARTS[part](date_col) for part in parts}
    )


def monthly(name: str) -> Hierarchy:
    """Return a year/quarter/month hierarchy over timestamp column ``name``, in UTC."""
    return _calendar_hierarchy(
        name, utc_date(F.unix_micros(name)), ["year", "quarter", "month"]
    )


def weekly(name: str) -> Hierarchy:
    """Return a calendar year/ISO week/day of month hierarchy. Late December can fall in week 1 of the same year."""
    return _calendar_hierarchy(
        name, utc_date(F.unix_micros(name)), ["year", "week", "day"]
    )


def snapshot_calendar(name: str = "snapshottime") -> Hierarchy:
    """Return the snapshot year/month/day hierarchy. It has no grand total, as summing across years is meaningless."""
    return replace(
        _calendar_hierarchy(name, F.col(name), ["year", "month", "day"]), has_all=False
    )


def _sums(count: str) -> dict[str, Column]:
    """Return the measures in additive form, with the mean split into a sum and a count."""
    hours = {name: F.col(name) for name in HOUR_FIELDS}
    return {count: F.lit(1), **hours, "_timed": F.expr("int(totalhours is not null)")}


def _aggregate_measures(
    cells: DataFrame, hierarchies: Sequence[Hierarchy], count: str
) -> DataFrame:
    totals = subtotals(cells, hierarchies, [count, *HOUR_FIELDS, "_timed"])
    return totals.withColumn(
        "avg_totalhours", F.try_divide("totalhours", "_timed")
    ).drop("_timed")


def ticket_facts(tracker: Tracker, columns: Sequence[str]) -> DataFrame:
    """Return the hour fields and the given current-view columns, reading only the required tables."""
    facts = with_hours(
        current_values(tracker, [name for name in columns if name != "resolutiontime"]),
        tracker,
    )
    if "resolutiontime" in columns:
        facts = with_last_change(facts, tracker, "resolution", "resolutiontime")
    return facts.withColumns(
        {name: F.timestamp_micros(name) for name in TIME_COLUMNS if name in columns}
    )


def cube(
    facts: DataFrame, hierarchies: Sequence[Hierarchy], count: str = "tickets"
) -> DataFrame:
    """Compute the count, the three hour sums and mean spent hours for every level combination of ``hierarchies``.

    ``facts`` may be the current view, :func:`ticket_facts`, stored snapshots or stored history;
    filter it to slice the cube. It is aggregated once, and subtotals are rolled up from that result.
    """
    levels = [
        level.alias(name) for name, level in hierarchy_levels(hierarchies).items()
    ]
    cells = facts.groupBy(*levels).agg(
        *(F.sum(value).alias(name) for name, value in _sums(count).items())
    )
    return _aggregate_measures(cells, hierarchies, count)


def _filter_facts(facts: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    for name, value in filters.items():
        facts = facts.filter(F.col(name).eqNullSafe(value))
    return facts


def current_cube(
    tracker: Tracker,
    hierarchies: Sequence[Hierarchy],
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Compute :func:`cube` over current tickets, optionally sliced by the column-to-value ``filters``."""
    columns = dict.fromkeys(
        [*(hierarchy.name for hierarchy in hierarchies), *(filters or {})]
    )
    return cube(
        _filter_facts(ticket_facts(tracker, list(columns)), filters or {}), hierarchies
    )


def rollup_per_dimension(
    facts: DataFrame, dimensions: Sequence[str], hierarchy: Hierarchy
) -> DataFrame:
    """Roll up each of ``dimensions`` by ``hierarchy`` in one pass. ``dimension`` holds the source column name."""
    unpivoted = facts.unpivot(
        list(HOUR_FIELDS), list(dimensions), "dimension", hierarchy.name
    )
    return cube(
        unpivoted, [replace(members("dimension"), has_all=False), hierarchy]
    ).drop("dimension_depth")


def replayed_cube(
    tracker: Tracker,
    as_of: datetime,
    hierarchies: Sequence[Hierarchy],
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Compute the cube over the snapshot calendar and ``hierarchies`` directly from the change log.

    Equivalent to :func:`cube` over the daily history with ``ticket_days`` as the count, but without
    exploding to one row per ticket and day. ``filters`` keeps the days on which a ticket had the given values.
    """
    columns = [*(hierarchy.name for hierarchy in hierarchies), *(filters or {})]
    fields = [name for name in columns if name not in TIME_COLUMNS]
    if "resolutiontime" in columns:
        fields.append("resolution")
    if "changetime" in columns:
        fields.extend(TRACKED_FIELDS)
    spans = field_spans(tracker, as_of, list(dict.fromkeys([*fields, *HOUR_FIELDS])))
    levels = hierarchy_levels(hierarchies)
    spans = _filter_facts(
        spans.withColumnRenamed("_resolutiontime", "resolutiontime"), filters or {}
    ).withColumns(levels)
    calendar = snapshot_calendar()
    cells = daily_totals(spans, list(levels), _sums("ticket_days")).withColumnRenamed(
        "day", calendar.name
    )
    return _aggregate_measures(
        cells.withColumns(calendar.levels), [calendar, *hierarchies], "ticket_days"
    )
