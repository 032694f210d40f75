"""Warehouse field definitions and custom field configuration."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.parsing import iso_date, plain_integer, plain_number
from ticketloom.operators.attributes import with_attributes
from ticketloom.sources.tracker import TICKET_COLUMNS, Tracker

# Custom fields for estimated, spent and remaining hours.
HOUR_FIELDS = ("estimatedhours", "totalhours", "remaininghours")

# Fields tracked in the daily history: ticket columns as strings, custom fields as numbers.
TRACKED_TEXT = (
    "type",
    "component",
    "severity",
    "priority",
    "owner",
    "reporter",
    "version",
    "milestone",
    "status",
    "resolution",
    "keywords",
)
TRACKED_NUMBERS = ("effort", *HOUR_FIELDS)
TRACKED_FIELDS = (*TRACKED_TEXT, *TRACKED_NUMBERS)


@dataclass(frozen=True)
class FieldSpec:
    """A configured custom field: its input ``type`` (text, select or date) and its ``datatype``."""

    name: str
    type: str = "text"
    datatype: str | None = None

    def typed(self, raw_value: Column) -> Column:
        """Parse ``raw_value`` as the field's type. Invalid numbers become 0 and invalid dates become null."""
        if self.type == "date":
            return iso_date(raw_value)
        if self.type == "text" and self.datatype == "float":
            return F.coalesce(plain_number(raw_value), F.lit(0.0))
        if self.type == "text" and self.datatype == "integer":
            return F.coalesce(plain_integer(raw_value), F.lit(0))
        return raw_value


def configured_fields(tracker: Tracker) -> list[FieldSpec]:
    """Collect the tracker's field specs, sorted by name. They define the view's schema, one spec per column."""
    rows = sorted(tracker.table("field_specs").collect(), key=lambda row: row.name)
    return [FieldSpec(row.name, row.type, row.datatype) for row in rows]


def current_values(tracker: Tracker, fields: Sequence[str]) -> DataFrame:
    """Return ``id``, ``time`` and the raw current values of ``fields``, whether ticket columns or custom fields."""
    columns = [
        name for name in fields if name in TICKET_COLUMNS and name not in ("id", "time")
    ]
    custom_fields = [name for name in fields if name not in TICKET_COLUMNS]
    tickets = tracker.tickets.select("id", "time", *columns)
    return (
        with_attributes(tickets, tracker.custom, custom_fields)
        if custom_fields
        else tickets
    )


def with_hours(
    tickets: DataFrame, tracker: Tracker, fields: Sequence[str] = HOUR_FIELDS
) -> DataFrame:
    """Add the hour fields as doubles; missing and invalid values become 0.

    Values are parsed before pivoting, since numeric columns avoid a sort-based aggregation.
    """
    parsed = tracker.custom.withColumn("value", plain_number("value"))
    return with_attributes(tickets, parsed, fields).fillna(0.0, list(fields))
