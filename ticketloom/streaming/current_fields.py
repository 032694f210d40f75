"""Each ticket's latest field values, updated incrementally from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.sources.reduced import AggregateTable
from ticketloom.sources.tracker import Tracker
from ticketloom.streaming.feeds import StreamJob, is_new_batch


class CurrentFieldsStream(StreamJob):
    """Upserts changes, excluding comments, into a table of (ticket, field, value, changed_at).

    The change with the latest event time wins, so late and duplicate rows are handled safely.
    """

    def __init__(self, tracker: Tracker, folder: str):
        super().__init__(tracker, folder)
        aggregations = [
            F.max_by("value", "changed_at").alias("value"),
            F.max("changed_at").alias("changed_at"),
        ]
        self._values = AggregateTable(
            tracker.spark, f"{folder}/current_fields", ["ticket", "field"], aggregations
        )
        self.appended_tables = [self._values]

    def prepare(self, df: DataFrame) -> DataFrame:
        changes = df.filter("field != 'comment'")
        return changes.selectExpr(
            "ticket",
            "field",
            "newvalue as value",
            "timestamp_micros(time) as changed_at",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(batch_id, self._values.stored):
            self._values.add(batch, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._values.read()
