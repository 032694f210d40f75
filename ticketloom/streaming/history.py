"""Daily history built incrementally from the change feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.times import EPOCH, day_end_micros, last_finished_day
from ticketloom.jobs.history import HistoryTable
from ticketloom.plans.changes import (
    LATENESS_THRESHOLD,
    initial_values,
    is_late,
    join_changes,
)
from ticketloom.plans.history import HistoryLayout
from ticketloom.session import materialize
from ticketloom.sources.stored import StoredTable
from ticketloom.sources.tracker import SCHEMAS, Tracker
from ticketloom.streaming.feeds import StreamJob, compute_watermark, is_new_batch

# Estimates depend on later data, which a stream has not received yet.
REPLAY_ONLY_LAYOUT = HistoryLayout(estimate_before=None)


class HistoryStream(StreamJob):
    """Appends each day to the history once the watermark passes it and no more changes can arrive on time.

    A windowed aggregation would emit no row for a ticket without changes, so the history table itself
    is the state: changes are staged, and each capture resumes from the last snapshot. Late changes are
    never applied; they are retained in :attr:`late` for :meth:`HistoryTable.repair`.

    ``initial`` holds each ticket's ``id``, ``time`` and values at creation. By default it is derived
    from the tracker whenever a day is written, which also backfills late-arriving tickets. Only days
    that have ended by ``as_of`` (default: now) are written.
    """

    def __init__(
        self,
        tracker: Tracker,
        folder: str,
        initial: DataFrame | None = None,
        as_of: datetime | None = None,
        layout: HistoryLayout = REPLAY_ONLY_LAYOUT,
    ):
        super().__init__(tracker, folder)
        self._as_of = as_of
        self._initial = initial
        self._landed = StoredTable(
            tracker.spark, f"{folder}/changes", partition_by=["delivery"]
        )
        self.history = HistoryTable(tracker.spark, f"{folder}/history", layout)
        self.appended_tables = [self._landed, self.history.stored]

    @property
    def late(self) -> DataFrame:
        """Changes that arrived too late to be included in their daily snapshot."""
        return self._changes("late")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(batch_id, self._landed):
            tracked_changes = batch.filter(
                F.col("field").isin(*self.history.layout.fields)
            )
            delivery = F.when(is_late(), "late").otherwise("on_time")
            self._landed.append(
                tracked_changes.withColumn("delivery", delivery), batch_id=batch_id
            )
        watermark = compute_watermark(batch, LATENESS_THRESHOLD + 1, self._as_of)
        if watermark is not None:
            self.complete(EPOCH + timedelta(microseconds=watermark))

    def complete(self, as_of: datetime) -> None:
        """Write all days before ``as_of``. Use when the feed is known to be complete for those days."""
        tracker = self.tracker.reopened()
        changes = self._changes("on_time")
        initial = (
            initial_values(tracker, self.history.layout.fields)
            if self._initial is None
            else self._initial
        )
        if not self.history.capture(
            tracker.with_tables(ticket_change=changes), as_of, initial=initial
        ):
            return
        # Retain only unapplied changes: those past the cutoff, and those for tickets not yet in the snapshot.
        before_cutoff = F.col("time") < day_end_micros(last_finished_day(as_of))
        past_changes = changes.filter(before_cutoff)
        snapshot_ids = initial.filter(before_cutoff).selectExpr("id as ticket")
        unmatched_ids = materialize(
            past_changes.select("ticket")
            .distinct()
            .join(snapshot_ids, "ticket", "left_anti")
        )
        unmatched_changes = join_changes(
            past_changes, unmatched_ids, "ticket", "left_semi"
        )
        pending = unmatched_changes.unionByName(
            changes.filter(~before_cutoff)
        ).withColumn("delivery", F.lit("on_time"))
        self._landed.replace(
            pending, lambda partition: partition["delivery"] == "on_time"
        )

    def read(self) -> DataFrame:
        return self.history.read()

    def _changes(self, delivery: str) -> DataFrame:
        if not self._landed.exists:
            return self.tracker.spark.createDataFrame([], SCHEMAS[self.source_table])
        return self._landed.read(
            lambda partition: partition["delivery"] == delivery
        ).drop("delivery")
