"""Daily history: every ticket's state at the end of every UTC day."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketloom.functions.columns import quoted
from ticketloom.functions.parsing import logged_number, format_logged_number
from ticketloom.functions.times import (
    day_end_micros,
    days_since_epoch,
    epoch_day,
    last_finished_day,
)
from ticketloom.operators.replay import changed_at, replay
from ticketloom.plans.closed import with_closed_flag
from ticketloom.plans.estimates import estimated_hours
from ticketloom.plans.fields import TRACKED_FIELDS, TRACKED_NUMBERS, current_values
from ticketloom.sources.tracker import TICKET_COLUMNS, Tracker

SNAPSHOT_DAY = "_snapshottime"

# Stored alongside the public columns, because an incremental capture cannot tell from isclosed alone
# whether the status has changed since the ticket was created or its history was imported.
STATUS_CHANGED = "_statuschanged"

# From this date on, every change to ESTIMATED_FIELDS was logged.
HOURS_LOGGED_FROM = date(2014, 1, 1)
ESTIMATED_FIELDS = ("totalhours", "remaininghours")

_TIMES = ("time", "changetime", "_resolutiontime")


@dataclass(frozen=True)
class HistoryLayout:
    """History table configuration: the tracked ``fields``, the numeric ones (``numbers``) and the estimate cutover.

    On days before ``estimate_before``, spent and remaining hours are estimated instead of replayed;
    None disables estimation. ``isclosed`` requires the type and status fields, and
    ``_resolutiontime`` requires the resolution field.
    """

    fields: Sequence[str] = TRACKED_FIELDS
    numbers: Sequence[str] = TRACKED_NUMBERS
    estimate_before: date | None = HOURS_LOGGED_FROM

    def as_note(self) -> dict:
        """Serialize the layout to a dict to be stored as table metadata."""
        cutover = self.estimate_before and self.estimate_before.isoformat()
        return {
            "fields": list(self.fields),
            "numbers": list(self.numbers),
            "estimate_before": cutover,
        }

    @classmethod
    def from_note(cls, metadata: dict) -> "HistoryLayout":
        """Deserialize a layout from the output of :meth:`as_note`."""
        cutover = metadata["estimate_before"] and date.fromisoformat(
            metadata["estimate_before"]
        )
        return cls(tuple(metadata["fields"]), tuple(metadata["numbers"]), cutover)

    @property
    def knows_closed(self) -> bool:
        """Whether the layout has the fields required to derive ``isclosed``."""
        return "type" in self.fields and "status" in self.fields

    @property
    def columns(self) -> list[str]:
        """The public columns of the history table, in order."""
        return [
            SNAPSHOT_DAY,
            *(["_resolutiontime"] if "resolution" in self.fields else []),
            *(["isclosed"] if self.knows_closed else []),
            "id",
            *(["type"] if "type" in self.fields else []),
            "time",
            "changetime",
            *(quoted(name) for name in self.fields if name != "type"),
        ]

    @property
    def schema(self) -> StructType:
        """The schema of the public columns."""
        types = {SNAPSHOT_DAY: "date", "isclosed": "int", "id": "bigint"}
        types |= dict.fromkeys(_TIMES, "timestamp") | dict.fromkeys(
            map(quoted, self.numbers), "double"
        )
        return StructType.fromDDL(
            ", ".join(f"{name} {types.get(name, 'string')}" for name in self.columns)
        )

    @property
    def tables(self) -> list[str]:
        """The child tables that a replay reads in addition to the ticket table."""
        has_custom_fields = not set(self.fields) <= set(TICKET_COLUMNS)
        return [
            "ticket_change",
            *(["ticket_custom"] if has_custom_fields else []),
            *(["ticket_time"] if self.estimated_on(None) else []),
        ]

    def estimated_on(self, day: date | None) -> list[str]:
        """Return the fields that are estimated on ``day``; None means the start of the history."""
        is_estimated = self.estimate_before is not None and (
            day is None or day < self.estimate_before
        )
        return [
            name for name in ESTIMATED_FIELDS if is_estimated and name in self.fields
        ]


FULL_HISTORY = HistoryLayout()


def origins_at_creation(tickets: DataFrame, rewind: bool) -> DataFrame:
    """Build each ticket's initial replay state, starting on its creation day.

    ``tickets`` holds ``id``, ``time`` and the fields as strings. These are the current values if
    ``rewind`` is set, and the values at creation otherwise.
    """
    return tickets.withColumns(
        {
            "start_day": epoch_day("time"),
            "rewind": F.lit(rewind),
            "changetime": F.lit(None).cast("bigint"),
            "_resolutiontime": F.lit(None).cast("bigint"),
            "isclosed": F.lit(0),
            STATUS_CHANGED: F.lit(False),
        }
    )


def origins_after(snapshot: DataFrame, layout: HistoryLayout) -> DataFrame:
    """Build each ticket's initial replay state from its ``snapshot`` row, starting on the following day."""
    time_columns = [name for name in _TIMES if name in snapshot.columns]
    return snapshot.withColumns(
        {
            **{name: F.unix_micros(name) for name in time_columns},
            **{
                name: format_logged_number(quoted(name))
                for name in layout.fields
                if name in layout.numbers
            },
            "start_day": F.unix_date(SNAPSHOT_DAY) + 1,
            "rewind": F.lit(False),
        }
    ).drop(SNAPSHOT_DAY)


def _estimate_change_points(
    tracker: Tracker, as_of: datetime, until: date, cutover: date
) -> DataFrame:
    """Return a marker row for each day a ticket's estimate changes, plus one at the cutover where estimates end."""
    spans = estimated_hours(tracker, min(until, cutover - timedelta(days=1)), as_of)
    cutover_day = days_since_epoch(cutover)
    return spans.selectExpr(
        "id",
        f"explode(if(last_day + 1 = {cutover_day}, array(first_day, {cutover_day}), array(first_day))) as day",
        f"struct({', '.join(ESTIMATED_FIELDS)}) as mark",
    )


def history_spans(
    tracker: Tracker,
    as_of: datetime,
    layout: HistoryLayout = FULL_HISTORY,
    *,
    since: date | None = None,
    until: date | None = None,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Return the history through ``until`` (default: the day before ``as_of``) as spans of unchanged state.

    Request only the fields you need: the field filter is pushed down to the change log scan. Pass
    ``origins`` to start from a known state instead of rewinding the current one.
    """
    until = last_finished_day(as_of, until)
    if origins is None:
        origins = origins_at_creation(
            current_values(tracker, layout.fields), rewind=True
        )
    estimated_fields = layout.estimated_on(since)
    markers = (
        _estimate_change_points(tracker, as_of, until, layout.estimate_before)
        if estimated_fields
        else None
    )
    spans = replay(
        origins.filter(F.col("time") < day_end_micros(until)),
        tracker.changes,
        layout.fields,
        until,
        since,
        markers,
    )

    columns = {
        name: logged_number(quoted(name))
        for name in layout.fields
        if name in layout.numbers
    }
    for name in estimated_fields:
        is_estimated = F.col("first_day") < days_since_epoch(layout.estimate_before)
        columns[name] = F.when(is_estimated, F.col("mark")[name]).otherwise(
            columns[name]
        )

    change_times = ", ".join(quoted(changed_at(name)) for name in layout.fields)
    columns["time"] = F.timestamp_micros("time")
    columns["changetime"] = F.expr(
        f"timestamp_micros(coalesce(greatest(changetime, {change_times}), time))"
    )
    columns_to_drop = ["mark", "_closed", *(changed_at(name) for name in layout.fields)]

    if "resolution" in layout.fields:
        columns["_resolutiontime"] = F.timestamp_micros(
            F.coalesce(changed_at("resolution"), "_resolutiontime")
        )
    else:
        columns_to_drop.append("_resolutiontime")

    # isclosed keeps its initial value until the status changes, so a ticket created in a closed status counts as open.
    if layout.knows_closed:
        spans = with_closed_flag(spans, tracker, name="_closed")
        columns[STATUS_CHANGED] = F.col(STATUS_CHANGED) | F.isnotnull(
            changed_at("status")
        )
        columns["isclosed"] = F.when(
            columns[STATUS_CHANGED], F.expr("int(_closed)")
        ).otherwise(F.col("isclosed"))
    else:
        columns_to_drop += [STATUS_CHANGED, "isclosed"]

    return spans.withColumns(columns).drop(*columns_to_drop)


def field_spans(
    tracker: Tracker, as_of: datetime, fields: Sequence[str], since: date | None = None
) -> DataFrame:
    """Return history spans for ``fields`` only, for reports that aggregate history without storing it."""
    return history_spans(tracker, as_of, HistoryLayout(fields), since=since)
