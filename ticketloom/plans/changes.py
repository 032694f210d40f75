"""Change log extracts and point-in-time ticket snapshots."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.columns import quoted
from ticketloom.functions.times import (
    MIN_EPOCH_MICROS,
    HOUR,
    day_end_micros,
    day_start_micros,
    epoch_day,
    to_epoch_micros,
    utc_date,
)
from ticketloom.operators.lookup import fits_broadcast, lookup, prefilter
from ticketloom.operators.ranges import IdRanges
from ticketloom.operators.sieve import BitmapFilter
from ticketloom.operators.timeline import with_next, with_running
from ticketloom.plans.fields import TRACKED_FIELDS, TRACKED_TEXT, current_values
from ticketloom.sources.tracker import TICKET_COLUMNS, TICKET_FIELDS, Tracker

STATE_FIELDS = ("status", "resolution", "owner", "milestone")

# A change is late if it arrives more than this many microseconds after its event time.
LATENESS_THRESHOLD = 24 * HOUR


def is_late(threshold: int = LATENESS_THRESHOLD) -> Column:
    """Return whether a change arrived more than ``threshold`` microseconds after its event time."""
    return F.col("arrived") - F.col("time") > threshold


def changes_arriving_after_day_end(
    tracker: Tracker, arrived_from: datetime | None = None
) -> DataFrame:
    """Return changes that arrived after their event day ended, which its nightly snapshot may have missed."""
    changes = tracker.changes.filter(epoch_day("arrived") > epoch_day("time"))
    return (
        changes
        if arrived_from is None
        else changes.filter(F.col("arrived") >= to_epoch_micros(arrived_from))
    )


def deduplicate_changes(changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the changes to ``fields`` with duplicate deliveries removed."""
    field_changes = changes.filter(F.col("field").isin(*fields))
    return field_changes.select(
        "ticket", "time", "field", "oldvalue", "newvalue"
    ).distinct()


def join_changes(
    changes: DataFrame, lookup_df: DataFrame, on: str, how: str
) -> DataFrame:
    """Join the deduplicated change log to ``lookup_df``, whose rows must already be distinct.

    Salting cannot separate identical rows, so deduplicate before a shuffle join, or after a broadcast join.
    """
    if fits_broadcast(lookup_df):
        return changes.join(F.broadcast(lookup_df), on, how).distinct()
    return lookup(
        changes.distinct(),
        lookup_df,
        [on],
        how,
        spread_by=["ticket", "time"],
        counted_in=changes,
    )


def filter_tickets(
    tracker: Tracker,
    ids: DataFrame,
    tables: Sequence[str],
    ranges: IdRanges | None = None,
) -> Tracker:
    """Return a tracker with the ticket table and ``tables`` filtered to ``ids``, which must be distinct.

    Ids increase over time, so ``ranges`` covering all of them let scans skip files from other periods.
    """

    def filter_table(name: str, key: str, salt_cols: Sequence[str]) -> DataFrame:
        df = (
            tracker.table(name)
            if ranges is None
            else tracker.table(name).filter(ranges.hold(key))
        )
        return prefilter(df, ids.select(F.col("id").alias(key)), salt_cols)

    time_cols = {"ticket_change": ["time"], "ticket_time": ["time_started"]}
    filtered_tables = {
        name: filter_table(name, "ticket", time_cols.get(name, ())) for name in tables
    }
    return tracker.with_tables(
        ticket=filter_table("ticket", "id", ()), **filtered_tables
    )


def filter_tickets_approx(
    tracker: Tracker, ids: DataFrame, tables: Sequence[str]
) -> Tracker:
    """Return a tracker with ``tables`` filtered to ``ids`` without shuffling them. A few false positives may remain."""
    id_filter = BitmapFilter(ids)
    return tracker.with_tables(
        **{
            name: id_filter.sift(
                tracker.table(name), "id" if name == "ticket" else "ticket"
            )
            for name in tables
        }
    )


def changes_between(
    tracker: Tracker, fields: Sequence[str], first_day: date, last_day: date
) -> DataFrame:
    """Return the changes to ``fields`` on the UTC days from ``first_day`` through ``last_day``."""
    in_range = (F.col("time") >= day_start_micros(first_day)) & (
        F.col("time") < day_end_micros(last_day)
    )
    return deduplicate_changes(tracker.changes.filter(in_range), fields).select(
        "ticket",
        F.timestamp_micros("time").alias("changed_at"),
        "field",
        utc_date("time").alias("day"),
        "oldvalue",
        "newvalue",
    )


def daily_net_changes(
    tracker: Tracker, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return the values before the first change and after the last, per ticket, field and UTC day."""
    return (
        deduplicate_changes(tracker.changes, fields)
        .groupBy("ticket", "field", utc_date("time").alias("day"))
        .agg(
            F.min_by("oldvalue", "time").alias("oldvalue"),
            F.max_by("newvalue", "time").alias("newvalue"),
            F.timestamp_micros(F.max("time")).alias("changed_at"),
            F.count("*").alias("changes"),
        )
    )


def _with_logged_values(
    tickets: DataFrame,
    changes: DataFrame,
    fields: Sequence[str],
    cutoffs: Mapping[str, int],
) -> DataFrame:
    """Add a column for each name in ``cutoffs`` that maps every changed field to its value just before the cutoff.

    ``<name>_changed_at`` is the time of the latest change before the cutoff. Values outside ``fields``
    are nulled out, to avoid shuffling comment text when only its timestamp is needed.
    """
    is_selected = F.col("field").isin(*fields)
    per_field = (
        changes.withColumns(
            {
                name: F.when(is_selected, F.col(name))
                for name in ("oldvalue", "newvalue")
            }
        )
        .groupBy(F.col("ticket").alias("id"), "field")
        .agg(
            F.expr("min(struct(time, oldvalue as value)) as first"),
            *(
                F.expr(
                    f"max(if(time < {cutoff}, struct(time, newvalue as value), null)) as {name}"
                )
                for name, cutoff in cutoffs.items()
            ),
        )
    )
    per_ticket = per_field.groupBy("id").agg(
        *(
            F.expr(
                f"map_from_entries(collect_list(struct(field, coalesce({name}, first).value))) as {name}"
            )
            for name in cutoffs
        ),
        *(F.expr(f"max({name}.time) as {name}_changed_at") for name in cutoffs),
    )
    return tickets.join(per_ticket, "id", "left")


def _value_at(cutoff_name: str, field: str) -> Column:
    logged_values = F.col(cutoff_name)
    return F.when(
        F.map_contains_key(logged_values, field), logged_values[field]
    ).otherwise(F.col(quoted(field)))


def initial_values(
    tracker: Tracker, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return ``id``, ``time`` and the value of each field at ticket creation.

    The initial value is the old value of the field's first change, or its current value if it never changed.
    """
    changes = tracker.changes.filter(F.col("field").isin(*fields))
    first_changes = changes.groupBy(F.col("ticket").alias("id")).agg(
        *(
            F.min(
                F.when(F.col("field") == name, F.expr("struct(time, oldvalue)"))
            ).alias(f"_first_{i}")
            for i, name in enumerate(fields)
        )
    )
    value_exprs = [
        f"if(_first_{i} is null, {quoted(name)}, _first_{i}.oldvalue) as {quoted(name)}"
        for i, name in enumerate(fields)
    ]
    return (
        current_values(tracker, fields)
        .join(first_changes, "id", "left")
        .selectExpr("id", "time", *value_exprs)
    )


def tickets_at(tracker: Tracker, as_of: datetime) -> DataFrame:
    """Reconstruct the ticket table as it was just before ``as_of``."""
    cutoff = to_epoch_micros(as_of)
    existing = tracker.tickets.filter(F.col("time") < cutoff)
    df = _with_logged_values(existing, tracker.changes, TICKET_FIELDS, {"past": cutoff})
    return df.withColumns(
        {
            **{name: _value_at("past", name) for name in TICKET_FIELDS},
            "time": F.timestamp_micros("time"),
            "changetime": F.timestamp_micros(F.coalesce("past_changed_at", "time")),
        }
    ).select(*TICKET_COLUMNS)


def differences_between(
    tracker: Tracker,
    first_day: date,
    second_day: date,
    fields: Sequence[str] = TRACKED_TEXT,
) -> DataFrame:
    """Diff two end-of-day snapshots, returning one row per changed field. Fields of new tickets are 'added'."""
    cutoffs = {
        "earlier": day_end_micros(first_day),
        "later": day_end_micros(second_day),
    }
    existing = current_values(tracker, fields).filter(F.col("time") < cutoffs["later"])
    df = _with_logged_values(
        existing, tracker.changes.filter(F.col("field").isin(*fields)), fields, cutoffs
    )
    per_field = df.unpivot(
        ["id", "time", *cutoffs], [quoted(name) for name in fields], "field", "current"
    )
    existed_before = f"time < {cutoffs['earlier']}"
    old_value, new_value = (
        f"if(map_contains_key({name}, field), {name}[field], current)"
        for name in cutoffs
    )
    return per_field.selectExpr(
        "id",
        "field",
        f"if({existed_before}, 'changed', 'added') as kind",
        f"if({existed_before}, {old_value}, null) as old_value",
        f"{new_value} as new_value",
    ).filter("old_value is distinct from new_value")


def state_periods(tracker: Tracker, fields: Sequence[str] = STATE_FIELDS) -> DataFrame:
    """Build the SCD Type 2 history of ``fields`` from ticket creation onward, with microsecond precision."""
    aliases = [f"set_{i}" for i in range(len(fields))]
    edits = tracker.changes.filter(F.col("field").isin(*fields)).select(
        F.col("ticket").alias("id"),
        "time",
        *(
            F.when(F.col("field") == name, F.expr("struct(newvalue as value)")).alias(
                col
            )
            for col, name in zip(aliases, fields)
        ),
    )
    creation_events = tracker.tickets.select("id", "time")
    events = (
        edits.unionByName(creation_events, allowMissingColumns=True)
        .groupBy("id", "time")
        .agg(*(F.max(col).alias(col) for col in aliases))
    )
    # A sentinel row sorts first, so that the initial values and creation time are forward-filled.
    sentinel_rows = initial_values(tracker, fields).selectExpr(
        "id",
        f"{MIN_EPOCH_MICROS}L as time",
        "time as created",
        *(
            f"struct({quoted(name)} as value) as {col}"
            for col, name in zip(aliases, fields)
        ),
    )
    timeline = with_running(
        events.unionByName(sentinel_rows, allowMissingColumns=True),
        ["id"],
        latest={f"was_{name}": name for name in ["created", *aliases]},
    )
    has_changed = " or ".join(
        f"({col} is not null and {col}.value is distinct from was_{col}.value)"
        for col in aliases
    )
    period_starts = timeline.filter(
        f"time = was_created or (time > was_created and ({has_changed}))"
    ).selectExpr(
        "id",
        "time",
        *(
            f"coalesce({col}, was_{col}).value as {quoted(name)}"
            for col, name in zip(aliases, fields)
        ),
    )
    return with_next(period_starts, ["id"], "time", "next_time").selectExpr(
        "id",
        "timestamp_micros(time) as valid_from",
        "timestamp_micros(next_time) as valid_to",
        *map(quoted, fields),
    )


def edit_summary(tracker: Tracker) -> DataFrame:
    """Return each ticket's edit count, first and last edit, and hours from creation to the first edit.

    An edit is the set of a ticket's changes that share a timestamp. A field belongs to the first edit
    if its own first change has that timestamp, which avoids collecting fields for intermediate edits.
    """
    changes = tracker.changes.withColumnRenamed("ticket", "id")
    edit_counts = changes.groupBy("id").agg(F.count_distinct("time").alias("edits"))
    bounds = (
        changes.groupBy("id", "field")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .groupBy("id")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.expr("sort_array(collect_list(struct(field, first, last))) as fields"),
        )
    )

    def build_edit_exprs(bound: str) -> tuple[str, str]:
        fields = f"filter(fields, each -> each.{bound} = {bound}).field"
        return (
            f"timestamp_micros({bound}) as {bound}_edit",
            f"array_join({fields}, ',') as {bound}_fields",
        )

    joined = tracker.tickets.join(edit_counts, "id", "left").join(bounds, "id", "left")
    return joined.selectExpr(
        "id",
        "coalesce(edits, 0) as edits",
        *build_edit_exprs("first"),
        *build_edit_exprs("last"),
        f"(first - time) / {HOUR} as response_hours",
    )


def active_tickets(
    tracker: Tracker, window_days: Sequence[int] = (1, 7, 28), precision: int = 14
) -> DataFrame:
    """For each day with changes, estimate the distinct tickets changed in each trailing window of ``window_days``.

    The log is read once to build one theta sketch per day, and the sketches are unioned per window.
    A union keeps the 2 ** ``precision`` smallest hashes, so unlike a HyperLogLog estimate, the result
    does not depend on row order or duplicates. The default precision has a standard error below 1%.
    """
    daily_sketches = tracker.changes.groupBy(utc_date("time").alias("changed_on")).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg("ticket", precision).alias("sketch"),
    )
    unions = {
        days: F.expr(
            f"theta_union_agg(sketch, {precision}) filter (where age < {days})"
        )
        for days in window_days
    }
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.expr("date_add(changed_on, age) as day"))
        .agg(
            F.expr("sum(rows) filter (where age = 0) as log_rows"),
            *(
                F.theta_sketch_estimate(union).alias(f"active_{days}d")
                for days, union in unions.items()
            ),
        )
        .filter("log_rows is not null")
    )
