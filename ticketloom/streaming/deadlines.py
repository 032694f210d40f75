"""Trial reminders emitted from the change feed as they become due, so skipped runs do not lose any."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.times import (
    MIN_EPOCH_MICROS,
    DAY,
    SECOND,
    epoch_day,
    epoch_seconds,
    to_epoch_micros,
)
from ticketloom.operators.lookup import prefilter
from ticketloom.operators.ranges import IdRanges
from ticketloom.plans.changes import (
    LATENESS_THRESHOLD,
    initial_values,
    is_late,
    join_changes,
    filter_tickets,
)
from ticketloom.plans.trials import BANDS, TRIAL_STATUS, Band
from ticketloom.session import materialize
from ticketloom.sources.growth import get_rows_added_since
from ticketloom.sources.stored import StoredTable
from ticketloom.sources.tracker import Tracker
from ticketloom.streaming.feeds import StreamJob, compute_watermark, is_new_batch


class DeadlineStream(StreamJob):
    """Finalizes each deadline once the watermark passes it and no earlier status change can arrive on time.

    Deadlines are derived from the tracker's current tickets on each batch, so tickets without changes
    are included. Every finalized deadline is recorded, whether or not it triggers a reminder. A
    late-arriving ticket therefore has its missed reminders backfilled, and none is emitted twice.

    ``initial`` holds each ticket's ``id``, ``time`` and ``status`` at creation, derived from the tracker
    by default. Deadlines at or after ``as_of`` (default: now) are not finalized.
    """

    def __init__(
        self,
        tracker: Tracker,
        folder: str,
        initial: DataFrame | None = None,
        as_of: datetime | None = None,
        bands: Sequence[Band] = BANDS,
    ):
        super().__init__(tracker, folder)
        self._as_of = as_of
        self._initial = initial
        self._days = [band.min_days for band in bands]
        self._moves = StoredTable(
            tracker.spark, f"{folder}/status_changes", sort_by=["ticket"]
        )
        self._settled = StoredTable(
            tracker.spark, f"{folder}/notices", partition_by=["raised"], sort_by=["day"]
        )
        self.appended_tables = [self._moves, self._settled]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(batch_id, self._moves):
            changes = batch.filter((F.col("field") == "status") & ~is_late()).select(
                "ticket", "time", "newvalue"
            )
            self._moves.append(changes, batch_id=batch_id)
        watermark = compute_watermark(batch, LATENESS_THRESHOLD, self._as_of)
        if watermark is not None:
            self._settle(watermark)

    def complete(self, as_of: datetime) -> None:
        """Finalize all deadlines before ``as_of``. Use when the feed is known to be complete up to that time."""
        self.tracker = self.tracker.reopened()
        self._settle(to_epoch_micros(as_of))

    def read(self) -> DataFrame:
        reminders = self._settled.read(lambda partition: partition["raised"] == "true")
        return reminders.selectExpr(
            "id", "band", "timestamp_micros(due) as due_at", "reporter"
        )

    def _deadlines(
        self, tickets: DataFrame, before: int, since: int | None = None
    ) -> DataFrame:
        """Return deadlines as (id, band, due, day). With ``since``, the scan is pruned by ticket creation time."""
        due = epoch_seconds("time") * SECOND + F.col("band") * DAY
        in_range = due < before
        if since is not None:
            periods = (
                F.col("time").between(since - days * DAY, before - days * DAY + SECOND)
                for days in self._days
            )
            tickets = tickets.filter(reduce(or_, periods, F.lit(False)))
            in_range = in_range & (due >= since)
        return (
            tickets.select("id", "time", F.explode(F.lit(self._days)).alias("band"))
            .filter(in_range)
            .select("id", "band", due.alias("due"))
            .withColumn("day", epoch_day("due"))
        )

    def _settle(self, before: int) -> None:
        """Finalize deadlines that have passed since the last call, plus earlier ones for tickets in new files.

        A full scan is needed only if the ticket table was rewritten. Per-day checksums then identify
        the days with new deadlines, so unchanged days are still excluded from the join.
        """
        metadata = self._settled.notes
        since = metadata.get("settled_before", MIN_EPOCH_MICROS)
        old_checksums = metadata.get("checksums", {})
        tickets = self.tracker.tickets if self._initial is None else self._initial
        before = max(before, since)
        new_tickets, files = get_rows_added_since(tickets, metadata.get("files"))
        if new_tickets is None:
            expired, checksums = self._deadlines(tickets, before), {}
        else:
            expired = self._deadlines(tickets, before, since).union(
                self._deadlines(new_tickets, before=since)
            )
            checksums = dict(old_checksums)
        for day, checksum in (
            expired.groupBy("day").agg(F.bit_xor(F.xxhash64("id", "band"))).collect()
        ):
            checksums[str(day)] = checksums.get(str(day), 0) ^ checksum

        is_changed = F.col("day").isin(
            [int(day) for day in checksums if checksums[day] != old_checksums.get(day)]
        )
        due = expired.filter(is_changed)
        if self._settled.exists:
            due = due.join(
                self._settled.read().filter(is_changed), ["id", "band"], "left_anti"
            )
        self._settled.append(
            self._judged(materialize(due)),
            settled_before=before,
            checksums=checksums,
            files=files,
        )

    def _judged(self, due: DataFrame) -> DataFrame:
        """Add ``reporter`` and the reminder flag ``raised``, true if the ticket was in trial status at its deadline."""
        ids = due.select("id").distinct()
        ranges = IdRanges.around(due)
        tracker = filter_tickets(
            self.tracker,
            ids,
            ["ticket_change"] if self._initial is None else [],
            ranges,
        )
        initial = (
            initial_values(tracker, ["status"])
            if self._initial is None
            else prefilter(self._initial, ids)
        )
        enriched = due.join(initial.select("id", "status"), "id").join(
            tracker.tickets.select("id", "reporter"), "id"
        )
        if self._moves.exists:
            changes = self._moves.read().filter(ranges.hold("ticket"))
            deadlines = due.selectExpr("id as ticket", "due")
            latest_changes = (
                join_changes(changes, deadlines, "ticket", "inner")
                .filter("time <= due")
                .groupBy(F.col("ticket").alias("id"), "due")
                .agg(F.expr("max(struct(time, newvalue)) as move"))
            )
            status = F.expr("if(move is null, status, move.newvalue)")
            enriched = enriched.join(latest_changes, ["id", "due"], "left").withColumn(
                "status", status
            )
        return enriched.select(
            *due.columns,
            "reporter",
            F.col("status").eqNullSafe(TRIAL_STATUS).alias("raised"),
        )
