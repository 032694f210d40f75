"""Replay a field-level change log into daily validity intervals per ticket (SCD Type 2)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import quoted
from ticketloom.functions.times import days_since_epoch, epoch_day

KNOWN_UNTIL = "_known_until"


def changed_at(field: str) -> str:
    """Return the name of the :func:`replay` output column holding the time of a field's latest change."""
    return f"_{field}_changed_at"


def _net_changes(changes: DataFrame, fields: Sequence[str], day: Column) -> DataFrame:
    """Return the first ``old`` value and the last ``new`` value with its ``time``, per ticket, ``day`` and field.

    Changes are partially aggregated before the shuffle and duplicates have no effect, so even a
    heavily edited ticket yields at most one row per field and day. Each field is identified by its
    ``slot``, its 1-based index in ``fields``.
    """
    slot = F.array_position(F.lit(list(fields)), F.col("field"))
    return (
        changes.filter(F.col("field").isin(*fields))
        .groupBy(F.col("ticket").alias("id"), day.alias("day"), slot.alias("slot"))
        .agg(
            F.min_by("oldvalue", "time").alias("old"),
            F.max_by("newvalue", "time").alias("new"),
            F.max("time").alias("time"),
        )
    )


def _forward_fill(events: DataFrame, slots: Sequence[int], marked: bool) -> DataFrame:
    """Forward-fill each slot's latest change, and add its first change and the ticket's ``origin`` to every event.

    Values are wrapped in structs so that a change to null is forward-filled like any other.
    """
    window_spec = "partition by id order by day"
    running_window = (
        f"over ({window_spec} rows between unbounded preceding and current row)"
    )
    full_window = (
        f"over ({window_spec} rows between unbounded preceding and unbounded following)"
    )
    # Each ticket has at most one row per field and day here. Its origin row has a null day and sorts first.
    # Repartition and sort explicitly, or the window's shuffle and sort would also carry its two inputs per field.
    sorted_events = events.repartition("id").sortWithinPartitions("id", "day")
    return sorted_events.selectExpr(
        "id",
        "day",
        f"lead(day) over ({window_spec}) as next_day",
        f"first(origin) {full_window} as origin",
        *([f"last(mark, true) {running_window} as mark"] if marked else []),
        *(
            f"last(if(slot = {slot}, struct(time, new), null), true) {running_window} as last_{slot}"
            for slot in slots
        ),
        *(
            f"first(if(slot = {slot}, struct(old), null), true) {full_window} as first_{slot}"
            for slot in slots
        ),
    )


def replay(
    snapshots: DataFrame,
    changes: DataFrame,
    fields: Sequence[str],
    until: date,
    since: date | None = None,
    markers: DataFrame | None = None,
) -> DataFrame:
    """Reconstruct each ticket's end-of-day values of ``fields`` as validity intervals through ``until``.

    ``snapshots`` has one row per ticket with ``id``, ``start_day`` (its first epoch day), a string
    value for each field, and ``rewind``. A field takes the new value of its most recent change.
    Before its first change it takes the snapshot value, unless ``rewind`` flags the snapshot as the
    ticket's current state, in which case the old value of the first change, if any, is used. If a
    snapshot has a KNOWN_UNTIL timestamp, it takes precedence over changes logged before that time.

    ``since`` drops earlier days. ``markers`` has rows of (id, day, mark); each starts a new interval, and
    the latest is returned as ``mark``. Other columns of ``snapshots`` are passed through to every interval.
    """
    last_day = days_since_epoch(until)
    start_day = F.col("start_day")
    day = F.least(epoch_day("time"), F.lit(last_day + 1))
    if since is not None:
        start_day, day = (
            F.greatest(value, F.lit(days_since_epoch(since)))
            for value in (start_day, day)
        )

    passthrough_cols = [
        quoted(name)
        for name in snapshots.columns
        if name not in ("id", "start_day", "rewind", *fields)
    ]
    snapshot_struct = F.struct(
        start_day.alias("start_day"), "rewind", *map(quoted, fields), *passthrough_cols
    )
    events = _net_changes(changes, fields, day).unionByName(
        snapshots.select("id", snapshot_struct.alias("origin")),
        allowMissingColumns=True,
    )
    if markers is not None:
        events = events.unionByName(markers, allowMissingColumns=True)

    fields_by_slot = dict(enumerate(fields, start=1))
    filled_events = _forward_fill(
        events, list(fields_by_slot), marked=markers is not None
    )
    if KNOWN_UNTIL in snapshots.columns:
        last_change_cols = [f"last_{slot}" for slot in fields_by_slot]
        null_if_stale = {
            name: F.expr(f"if({name}.time < origin.{KNOWN_UNTIL}, null, {name})")
            for name in last_change_cols
        }
        filled_events = filled_events.withColumns(null_if_stale)
    intervals = filled_events.selectExpr(
        "id",
        "origin is not null as _known",
        "greatest(day, origin.start_day) as first_day",
        f"least(next_day - 1, {last_day}) as last_day",
        *(f"origin.{name}" for name in passthrough_cols),
        *([] if markers is None else ["mark"]),
        *(
            f"""case when last_{slot} is not null then last_{slot}.new
                     when first_{slot} is not null and origin.rewind then first_{slot}.old
                     else origin.{quoted(field)} end as {quoted(field)}"""
            for slot, field in fields_by_slot.items()
        ),
        *(
            f"last_{slot}.time as {quoted(changed_at(field))}"
            for slot, field in fields_by_slot.items()
        ),
    )
    return intervals.filter("_known and first_day <= last_day").drop(
        "_known", KNOWN_UNTIL
    )
