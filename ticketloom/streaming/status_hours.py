"""Hours in completed status intervals per ticket and status, exact even when changes arrive out of order.

A late change splits an interval that was already counted. To correct this without reprocessing the
ticket's full history, a ledger records each interval with its start time, plus a revision whenever
that time changes. A batch reads only the ledger rows for its own tickets from its earliest change
onward, and appends the deltas to the totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.times import (
    MIN_EPOCH_MICROS,
    DAY,
    MILLIS_PER_HOUR,
    epoch_millis,
    floor_div,
)
from ticketloom.operators.lookup import lookup, prefilter
from ticketloom.operators.ranges import IdRanges
from ticketloom.operators.timeline import with_previous
from ticketloom.session import materialize
from ticketloom.sources.reduced import AggregateTable
from ticketloom.sources.stored import StoredTable
from ticketloom.sources.tracker import Tracker
from ticketloom.streaming.feeds import StreamJob, is_new_batch

# The ledger is partitioned by interval end time, so a batch can prune older partitions without listing their files.
LEDGER_PERIOD = 28 * DAY


class StatusHoursStream(StreamJob):
    """Maintains the count and total hours of completed status intervals per ticket and status."""

    def __init__(self, tracker: Tracker, folder: str):
        super().__init__(tracker, folder)
        self._ledger = StoredTable(
            tracker.spark,
            f"{folder}/stays",
            partition_by=["period"],
            sort_by=["ticket"],
        )
        aggregations = [
            F.sum("visits").alias("visits"),
            F.sum("millis").alias("millis"),
            F.max("time").alias("time"),
        ]
        self._totals = AggregateTable(
            tracker.spark, f"{folder}/status_hours", ["ticket", "status"], aggregations
        )
        self.appended_tables = [self._ledger, self._totals]

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.filter("field = 'status'").selectExpr(
            "ticket", "time", "oldvalue as status"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(batch_id, self._ledger):
            since = batch.agg(
                F.coalesce(F.min("time"), F.lit(-MIN_EPOCH_MICROS))
            ).first()[0]
            metadata = {
                "batch": F.lit(batch_id).cast("bigint"),
                "period": floor_div("time", LEDGER_PERIOD),
            }
            self._ledger.append(
                self._revisions(batch, since).withColumns(metadata),
                batch_id=batch_id,
                horizon=since,
            )
        if not is_new_batch(batch_id, self._totals.stored):
            return

        revisions = self._ledger_from(self._ledger.notes["horizon"]).filter(
            F.col("batch") == batch_id
        )
        self._totals.add(
            revisions.select("ticket", "status", "visits", "millis", "time"),
            batch_id=batch_id,
        )

    def read(self) -> DataFrame:
        return self._totals.read().selectExpr(
            "ticket", "status", "visits", f"millis / {MILLIS_PER_HOUR} as hours"
        )

    def _ledger_from(self, since: int) -> DataFrame:
        recent = self._ledger.read(
            lambda partition: int(partition["period"]) >= since // LEDGER_PERIOD
        )
        return recent.filter(F.col("time") >= since)

    def _timeline(
        self, batch: DataFrame, ticket_ids: DataFrame, ranges: IdRanges, since: int
    ) -> DataFrame:
        """Merge the batch with stored changes from its earliest event time, ``since``; one row per ticket and time.

        Rows that are not ``open`` represent older changes and only mark the start of the next interval.
        """
        events = batch.selectExpr(
            "*", "true as open", "false as counted", "bigint(null) as counted_from"
        )
        if self._ledger.exists:
            candidates = self._ledger_from(since).filter(ranges.hold("ticket"))
            stored = prefilter(candidates, ticket_ids, spread_by=["time"]).selectExpr(
                "ticket",
                """stack(2, time, status, true, true, began, began, null, false, true, null)
                   as (time, status, open, counted, counted_from)""",
            )
            latest = self._totals.read_for(ticket_ids, ranges).select("ticket", "time")
            events = (
                stored.filter("time is not null")
                .unionByName(events)
                .unionByName(latest, allowMissingColumns=True)
            )
        columns = ("status", "open", "counted", "counted_from")
        return events.groupBy("ticket", "time").agg(
            *(F.max(name).alias(name) for name in columns)
        )

    def _revisions(self, batch: DataFrame, since: int) -> DataFrame:
        """Return the intervals that the batch adds or shortens, with the deltas to apply to the totals."""
        ticket_ids = materialize(batch.select("ticket").distinct())
        ranges = IdRanges.around(ticket_ids.toDF("id"))
        intervals = with_previous(
            self._timeline(batch, ticket_ids, ranges, since),
            ["ticket"],
            "time",
            "began",
        )
        revised = intervals.filter(
            "open and (not counted or began is distinct from counted_from)"
        )
        tickets = self.tracker.tickets.filter(ranges.hold("id"))
        creation_times = prefilter(
            tickets.selectExpr("id as ticket", "time as created"), ticket_ids
        )
        previous_start = F.expr("if(counted, coalesce(counted_from, created), time)")
        return lookup(
            revised,
            creation_times,
            ["ticket"],
            "inner",
            spread_by=["time"],
            sized_as=ticket_ids,
        ).select(
            *("ticket", "time", "status", "began"),
            F.expr("bigint(not counted) as visits"),
            (
                epoch_millis(previous_start)
                - epoch_millis(F.coalesce("began", "created"))
            ).alias("millis"),
        )
