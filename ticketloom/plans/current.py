"""The current view: one wide, typed row per ticket."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import quoted
from ticketloom.functions.parsing import VERSION_PARTS, version_parts
from ticketloom.functions.times import (
    CALENDAR_PARTS,
    calendar_parts,
    utc_date,
    truncated_timestamp,
)
from ticketloom.operators.attributes import with_attributes
from ticketloom.plans.fields import HOUR_FIELDS, FieldSpec
from ticketloom.plans.people import (
    DISPLAY_NAMES,
    QUALITY_CONTACT,
    ROLES,
    with_display_names,
)
from ticketloom.sources.tracker import Tracker

VIEW_NAME = "ticket_current"

TIME_COLUMNS = ("time", "changetime", "resolutiontime")
VERSION_COLUMNS = ("version", "resolvedinversion")

BUILT_IN_CUSTOM_FIELDS = (
    FieldSpec(QUALITY_CONTACT),
    FieldSpec("resolvedinversion"),
    *(FieldSpec(name, "text", "float") for name in HOUR_FIELDS),
)


def _expand_with_suffixes(names: Sequence[str], suffixes: Sequence[str]) -> list[str]:
    return [
        column
        for name in names
        for column in (name, *(f"{name}_{suffix}" for suffix in suffixes))
    ]


VIEW_COLUMNS = (
    "id",
    "type",
    *_expand_with_suffixes(TIME_COLUMNS, list(CALENDAR_PARTS)),
    *("summary", "description", "cc", "component", "severity", "priority"),
    *_expand_with_suffixes(ROLES, ["name"]),
    *_expand_with_suffixes(VERSION_COLUMNS, VERSION_PARTS),
    *("milestone", "status", "resolution", "keywords"),
    *HOUR_FIELDS,
)

# Snapshots feed the history cube, which does not use free-text columns.
SNAPSHOT_COLUMNS = tuple(
    name
    for name in VIEW_COLUMNS
    if name not in ("summary", "description", "cc", *DISPLAY_NAMES)
)


def with_last_change(
    tickets: DataFrame, tracker: Tracker, field: str, output_col: str
) -> DataFrame:
    """Add the epoch time of the latest change to ``field``, including one that cleared it; null if it never changed."""
    changes = tracker.changes.filter(F.col("field") == field)
    return tickets.join(
        changes.groupBy(F.col("ticket").alias("id")).agg(
            F.max("time").alias(output_col)
        ),
        "id",
        "left",
    )


def non_conflicting_fields(fields: Sequence[FieldSpec]) -> list[FieldSpec]:
    """Drop fields whose names collide with a view column or an earlier field, ignoring case as Spark does."""
    used_names = set(VIEW_COLUMNS)
    extra_fields = []
    for spec in fields:
        if spec.name.lower() not in used_names:
            used_names.add(spec.name.lower())
            extra_fields.append(spec)
    return extra_fields


def with_custom_fields(
    tickets: DataFrame, tracker: Tracker, fields: Sequence[FieldSpec]
) -> DataFrame:
    """Add one column per field. Names and types come from the field specs, with no schema inference."""
    raw = with_attributes(tickets, tracker.custom, [spec.name for spec in fields])
    return raw.withColumns(
        {spec.name: spec.typed(F.col(quoted(spec.name))) for spec in fields}
    )


def current_view(
    tracker: Tracker, fields: Sequence[FieldSpec] = (), named: Sequence[str] = ROLES
) -> DataFrame:
    """Return each ticket with calendar and version parts, display names, hours and the configured ``fields``.

    All joins are left joins to one row per ticket, so Spark eliminates those whose columns a query omits.
    Display names share a single join, so use ``named`` to restrict the lookup to the roles you need.
    """
    extra_fields = non_conflicting_fields(fields)
    tickets = with_custom_fields(
        tracker.tickets, tracker, [*BUILT_IN_CUSTOM_FIELDS, *extra_fields]
    )
    tickets = with_display_names(
        with_last_change(tickets, tracker, "resolution", "resolutiontime"),
        tracker,
        named,
    )
    excluded_columns = {f"{role}_name" for role in ROLES if role not in named}
    derived_columns = {}
    for name in TIME_COLUMNS:
        derived_columns |= {
            name: truncated_timestamp(name),
            **calendar_parts(utc_date(name), name),
        }
    for name in VERSION_COLUMNS:
        derived_columns |= version_parts(name)
    columns = [name for name in VIEW_COLUMNS if name not in excluded_columns]
    return tickets.withColumns(derived_columns).selectExpr(
        *columns, *(quoted(spec.name) for spec in extra_fields)
    )


def update_view(
    tracker: Tracker,
    name: str = VIEW_NAME,
    fields: Sequence[FieldSpec] = (),
    drop: bool = False,
) -> DataFrame:
    """Create or replace the temporary view ``name`` for SQL users, dropping it first if ``drop`` is set."""
    if drop:
        tracker.spark.catalog.dropTempView(name)
    current_view(tracker, fields).createOrReplaceTempView(name)
    return tracker.spark.table(name)


def build_snapshot(view: DataFrame, day: date) -> DataFrame:
    """Drop free-text columns from the current ``view`` and add the snapshot date ``day`` and its calendar parts."""
    date_columns = {
        "snapshottime": F.lit(day),
        **calendar_parts(F.lit(day), "snapshottime"),
    }
    return view.withColumns(date_columns).selectExpr(*date_columns, *SNAPSHOT_COLUMNS)
