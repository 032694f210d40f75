"""Streaming change counts per day and field."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.times import DAY, utc_date
from ticketloom.operators.lookup import prefilter
from ticketloom.plans.changes import is_late
from ticketloom.session import materialize
from ticketloom.sources.stored import StoredTable
from ticketloom.sources.tracker import Tracker
from ticketloom.streaming.feeds import StreamJob, is_new_batch

COUNT_COLUMNS = ("changes", "tickets", "late_changes")

_TICKET_DAY_KEYS = ("day", "field", "ticket")


class ActivityStream(StreamJob):
    """Maintains counts of changes, distinct tickets and late changes per day and field.

    Rows that arrive more than ``max_delay_days`` after their event time are dropped. All others are
    counted regardless of file order: processed changes are stored partitioned by day, and each batch
    is deduplicated against those for the same tickets and days.
    """

    def __init__(self, tracker: Tracker, folder: str, max_delay_days: int = 7):
        super().__init__(tracker, folder)
        self._max_delay_days = max_delay_days
        self._counts = StoredTable(tracker.spark, f"{folder}/daily_activity")
        self._seen = StoredTable(tracker.spark, f"{folder}/seen", partition_by=["day"])
        self.appended_tables = [self._seen]

    def prepare(self, df: DataFrame) -> DataFrame:
        accepted = df.filter(~is_late(self._max_delay_days * DAY))
        return accepted.select(
            utc_date("time").alias("day"),
            "field",
            "ticket",
            "time",
            is_late().alias("late"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(batch_id, self._seen):
            return
        changes = materialize(batch.distinct())
        # Write the counts first, since they depend on the deduplication state from before this batch.
        if is_new_batch(batch_id, self._counts):
            counts = self._added_counts(changes)
            if self._counts.exists:
                counts = counts.unionByName(self._counts.read())
            totals = counts.groupBy("day", "field").agg(
                *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
            )
            self._counts.replace(totals, batch_id=batch_id)
        self._seen.append(changes.hint("rebalance", "day"), batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()

    def _added_counts(self, changes: DataFrame) -> DataFrame:
        """Return the count increments per day and field for each ticket in the batch."""
        flagged = changes.withColumn("new", F.lit(True))
        if self._seen.exists:
            days = {str(day) for (day,) in changes.select("day").distinct().collect()}
            stored_changes = self._seen.read(lambda partition: partition["day"] in days)
            seen = prefilter(
                stored_changes,
                changes.select(*_TICKET_DAY_KEYS).distinct(),
                spread_by=["time"],
            )
            flagged = flagged.unionByName(seen.withColumn("new", F.lit(False)))
        return (
            flagged.groupBy(*_TICKET_DAY_KEYS, "time")
            .agg(F.every("new").alias("new"), F.every("late").alias("late"))
            .groupBy(*_TICKET_DAY_KEYS)
            .agg(
                F.expr("count_if(new) as changes"),
                F.expr("bigint(every(new)) as tickets"),
                F.expr("count_if(new and late) as late_changes"),
            )
            .drop("ticket")
        )
