"""Time in status.

A stay is the interval that a ticket spends in one status. Each status change ends a stay in the old
status, which started at the previous status change or at ticket creation. Each ticket also has an
ongoing stay in its current status, which started at the latest change into that status or at
creation. Changes are ordered with microsecond precision; durations are measured in milliseconds.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.times import (
    MIN_EPOCH_MICROS,
    MILLIS_PER_DAY,
    MILLIS_PER_HOUR,
    MILLISECOND,
    epoch_millis,
    to_epoch_micros,
)
from ticketloom.operators.lookup import lookup
from ticketloom.operators.timeline import (
    slice_width,
    with_previous,
    with_running,
    with_slice,
)
from ticketloom.plans.changes import join_changes
from ticketloom.plans.closed import open_tickets
from ticketloom.session import materialize
from ticketloom.sources.tracker import Tracker

# A timeline slice emits two rows for the second pass, whereas a slice of stays emits one per status
# pair. Slices of stays are wider by this factor to compensate.
_SLICES_PER_BUNDLE = 24


def status_changes(changes: DataFrame, *value_columns: str) -> DataFrame:
    """Return the distinct status changes with ``ticket``, ``time`` and ``value_columns``."""
    return (
        changes.filter("field = 'status'")
        .select("ticket", "time", *value_columns)
        .distinct()
    )


def status_transitions(tracker: Tracker, *value_columns: str) -> DataFrame:
    """Return the status changes with ``began``, the previous change's time; null means ticket creation."""
    return with_previous(
        status_changes(tracker.changes, *value_columns), ["ticket"], "time", "began"
    )


def _aggregate_stays_by_slice(transitions: DataFrame) -> DataFrame:
    """Aggregate the stays ended by ``transitions`` per ticket, time ``slice``, old status and new status.

    A null ``began`` means the stay started before the slice. Such stays are counted in ``open_starts``
    and measured from the epoch here; :func:`_completed_stays` subtracts the actual start time later.
    """
    return transitions.groupBy("ticket", "slice", "oldvalue", "newvalue").agg(
        F.count("*").alias("finished"),
        F.count_if(~F.col("is_timed")).alias("untimed"),
        F.count_if(F.isnull("began")).alias("open_starts"),
        F.expr("sum(if(is_timed, double(ended - coalesce(began, 0)), null)) as millis"),
        F.max("ended").alias("last_end"),
    )


def _transitions_since_previous(changes: DataFrame) -> DataFrame:
    """Return the status changes with ``began`` set to the time of the previous change in the same slice."""
    width = _SLICES_PER_BUNDLE * slice_width(changes.sparkSession)
    transitions = with_slice(
        status_changes(changes, "oldvalue", "newvalue"), "slice", width
    )
    slice_window = Window.partitionBy("ticket", "slice").orderBy("time")
    start_time = F.lag("time").over(slice_window)
    return transitions.withColumns(
        {
            "began": epoch_millis(start_time),
            "ended": epoch_millis("time"),
            "is_timed": F.lit(True),
        }
    )


def _transitions_since_first_entry(changes: DataFrame) -> DataFrame:
    """Return the status changes under the legacy rule: every stay starts at the first entry into its status.

    A change that sets any field to the same text counts as an entry. ``is_timed`` is false if the status
    was first entered at or after the end of the stay. No ordering is needed, so a single slice is used.
    """
    statuses = materialize(
        changes.filter("field = 'status'").select("newvalue").distinct()
    )
    first_entries = (
        join_changes(
            changes.select("ticket", "time", "field", "newvalue"),
            statuses,
            "newvalue",
            "left_semi",
        )
        .groupBy("ticket", F.col("newvalue").alias("oldvalue"))
        .agg(
            F.min("time").alias("entry"), F.expr("bool_or(field = 'status') as entered")
        )
        .filter("entered")
    )
    exits = status_changes(changes, "oldvalue", "newvalue")
    return lookup(
        exits, first_entries, ["ticket", "oldvalue"], "left", spread_by=["time"]
    ).withColumns(
        {
            "slice": F.lit(0),
            "began": epoch_millis("entry"),
            "ended": epoch_millis("time"),
            "is_timed": F.expr("entry is null or entry < time"),
        }
    )


def _completed_stays(tracker: Tracker, from_first_entry: bool = False) -> DataFrame:
    """Return partial aggregates of completed stays per ticket and ``oldvalue`` to ``newvalue`` transition.

    ``finished`` counts the stays, ``untimed`` counts those with an unknown start, ``millis`` is the
    total duration of the rest, and ``last_end`` is the time of the latest transition. Each ticket also
    gets a row with no stays, its current status as both values, and ``created``. Times are epoch
    milliseconds.

    Stays are pre-aggregated by time slice before the shuffle by ticket, so the rows per ticket are
    bounded by the number of slices and status pairs. The output is partitioned by ticket for
    downstream aggregations and joins.
    """
    transitions = (
        _transitions_since_first_entry
        if from_first_entry
        else _transitions_since_previous
    )(tracker.changes)
    creation_rows = tracker.tickets.withColumn(
        "created", epoch_millis("time")
    ).selectExpr(
        "id as ticket",
        f"{MIN_EPOCH_MICROS}L as slice",
        "status as oldvalue",
        "status as newvalue",
        "created",
    )
    preceding_slices = (
        Window.partitionBy("ticket")
        .orderBy("slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        _aggregate_stays_by_slice(transitions)
        .unionByName(creation_rows, allowMissingColumns=True)
        .withColumns(
            {
                f"earlier_{name}": F.max(name).over(preceding_slices)
                for name in ("last_end", "created")
            }
        )
        .filter("created is not null or earlier_created is not null")
        .selectExpr(
            *(
                "ticket",
                "oldvalue",
                "newvalue",
                "finished",
                "untimed",
                "last_end",
                "created",
            ),
            "millis - double(open_starts) * coalesce(earlier_last_end, earlier_created) as millis",
        )
    )


def status_totals(
    tracker: Tracker, as_of: datetime, from_first_entry: bool = False
) -> DataFrame:
    """Return one row of totals per ticket and status that it has been in or has entered.

    ``visits`` counts the stays, ``untimed`` counts those with an unknown start, and ``hours`` is the
    total duration of the rest. ``last_entered`` is the time of the latest change into the status.
    ``current_days`` is the duration of the ongoing stay and is set only for the current status.
    """
    unpivoted = _completed_stays(tracker, from_first_entry).selectExpr(
        "ticket",
        """stack(2, oldvalue, finished, untimed, millis, created, null,
                    newvalue, null, null, null, null, if(newvalue is null, null, last_end))
           as (status, finished, untimed, millis, created, entered)""",
    )
    totals = unpivoted.groupBy("ticket", "status").agg(
        *(F.sum(name).alias(name) for name in ("finished", "untimed", "millis")),
        *(F.max(name).alias(name) for name in ("created", "entered")),
    )
    ongoing_millis = F.when(
        F.isnotnull("created"),
        to_epoch_micros(as_of) // MILLISECOND - F.coalesce("entered", "created"),
    )
    return totals.withColumn("running", ongoing_millis).selectExpr(
        "ticket",
        "status",
        "coalesce(finished, 0) + int(running is not null) as visits",
        "coalesce(untimed, 0) as untimed",
        f"coalesce(millis + running, millis, running) / {MILLIS_PER_HOUR} as hours",
        "timestamp_millis(entered) as last_entered",
        f"running / {MILLIS_PER_DAY} as current_days",
    )


def with_current_stay(tickets: DataFrame, tracker: Tracker) -> DataFrame:
    """Add ``stay_began`` in epoch milliseconds: the latest change into the current status, or creation if none."""
    latest_entries = (
        tracker.changes.filter("field = 'status'")
        .groupBy(F.col("ticket").alias("id"), F.col("newvalue").alias("status"))
        .agg(F.max("time").alias("stay_began"))
    )
    joined = tickets.join(latest_entries, ["id", "status"], "left")
    return joined.withColumn(
        "stay_began", epoch_millis(F.coalesce("stay_began", "time"))
    )


def stays(tracker: Tracker, as_of: datetime) -> DataFrame:
    """Return each ticket's stays in epoch milliseconds, numbered by ``seq`` with the ongoing stay last."""
    completed = status_changes(tracker.changes, "oldvalue").select(
        "ticket",
        "time",
        F.col("oldvalue").alias("status"),
        epoch_millis("time").alias("enddate"),
    )
    # Add two sentinel rows per ticket: creation sorts before all changes, the ongoing stay after them.
    sentinels = (
        with_current_stay(tracker.tickets, tracker)
        .withColumn("time", epoch_millis("time"))
        .selectExpr(
            "id as ticket",
            "true as known",
            f"""stack(2, {MIN_EPOCH_MICROS}L, null, null, time,
                     {-MIN_EPOCH_MICROS}L, status, stay_began, {to_epoch_micros(as_of) // MILLISECOND}L)
            as (time, status, startdate, enddate)""",
        )
    )
    timeline = with_running(
        completed.unionByName(sentinels, allowMissingColumns=True).withColumn(
            "one", F.lit(1)
        ),
        ["ticket"],
        sums={"seq": "one"},
        latest={"previous_end": "enddate", "after_creation": "known"},
    )
    return (
        timeline.filter("after_creation")
        .selectExpr(
            "ticket",
            "seq",
            "status",
            "coalesce(startdate, previous_end) as startdate",
            "enddate",
            "known is not null as is_current",
        )
        .withColumn("hours", F.expr(f"(enddate - startdate) / {MILLIS_PER_HOUR}"))
    )


def stay_percentiles(tracker: Tracker, accuracy: int = 2_000) -> DataFrame:
    """Return duration percentiles of completed stays per status and priority; rank error is at most 1 / accuracy."""
    tickets = tracker.tickets.selectExpr("id as ticket", "time as created", "priority")
    transitions = status_transitions(tracker, "oldvalue")
    hours = (
        epoch_millis("time") - epoch_millis(F.coalesce("began", "created"))
    ) / MILLIS_PER_HOUR
    percentiles = (50, 90, 99)
    return (
        lookup(
            transitions,
            tickets,
            ["ticket"],
            "inner",
            spread_by=["time"],
            counted_in=tracker.changes,
        )
        .groupBy(F.col("oldvalue").alias("status"), "priority")
        .agg(
            F.count("*").alias("stays"),
            F.max(hours).alias("max_hours"),
            F.percentile_approx(
                hours, [percentile / 100 for percentile in percentiles], accuracy
            ).alias("found"),
        )
        .withColumns(
            {
                f"p{percentile}_hours": F.col("found")[i]
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("found")
    )


def stalest_tickets(
    tracker: Tracker, as_of: datetime, per_component: int = 10
) -> DataFrame:
    """Return the open tickets in each component with the longest time in their current status.

    Spark also applies the limit on ``place`` before the shuffle, so large components do not cause skew.
    """
    rank = F.row_number().over(
        Window.partitionBy("component").orderBy("stay_began", "id")
    )
    return (
        with_current_stay(open_tickets(tracker), tracker)
        .withColumn("place", rank)
        .filter(F.col("place") <= per_component)
        .selectExpr(
            *("component", "place", "id", "status", "owner", "summary"),
            f"({to_epoch_micros(as_of) // MILLISECOND} - stay_began) / {MILLIS_PER_DAY} as days_in_current_status",
        )
    )
