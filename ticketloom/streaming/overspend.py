"""Alerts for tickets whose logged work exceeds their estimate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.parsing import plain_number
from ticketloom.functions.times import SECONDS_PER_HOUR
from ticketloom.operators.ranges import IdRanges
from ticketloom.plans.changes import filter_tickets
from ticketloom.plans.worklog import work_totals
from ticketloom.session import materialize
from ticketloom.sources.reduced import AggregateTable
from ticketloom.sources.tracker import Tracker
from ticketloom.streaming.feeds import StreamJob, is_new_batch


class OverspendStream(StreamJob):
    """Creates, updates and clears alerts as work log entries arrive.

    Spark maintains a running total per ticket and emits the totals updated by each batch. Each is
    re-evaluated to an alert or null, and the latest result per ticket takes precedence.
    """

    source_table = "ticket_time"
    output_mode = "update"

    def __init__(self, tracker: Tracker, folder: str):
        super().__init__(tracker, folder)
        aggregations = [
            F.max_by("alert", "batch").alias("alert"),
            F.max("batch").alias("batch"),
        ]
        self._verdicts = AggregateTable(
            tracker.spark, f"{folder}/overspend_alerts", ["id"], aggregations
        )
        self.appended_tables = [self._verdicts]

    def prepare(self, df: DataFrame) -> DataFrame:
        return work_totals(df, "ticket").withColumnRenamed("ticket", "id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits aggregation state only once the whole batch is computed, so materialize replayed batches too.
        totals = materialize(batch)
        if is_new_batch(batch_id, self._verdicts.stored):
            alert_updates = self._judged(totals).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            )
            self._verdicts.add(alert_updates, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._verdicts.read().filter("alert is not null").select("id", "alert.*")

    def _judged(self, totals: DataFrame) -> DataFrame:
        batch_tracker = filter_tickets(
            self.tracker, totals, ["ticket_custom"], IdRanges.around(totals)
        )
        estimates = batch_tracker.custom.filter("name = 'estimatedhours'").select(
            F.col("ticket").alias("id"), plain_number("value").alias("estimatedhours")
        )
        alert = "struct(owner, estimatedhours, logged_hours, logged_hours - estimatedhours as overspend, entries)"
        return (
            totals.join(batch_tracker.tickets.join(estimates, "id"), "id", "left")
            .withColumn("logged_hours", F.col("seconds_worked") / SECONDS_PER_HOUR)
            .selectExpr(
                "id",
                f"if(estimatedhours > 0 and logged_hours > estimatedhours, {alert}, null) as alert",
            )
        )
