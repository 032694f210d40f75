"""Ticket counts and remaining hours by milestone and status, updated incrementally from ticket and change feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.parsing import plain_number
from ticketloom.functions.times import MIN_EPOCH_MICROS
from ticketloom.operators.ranges import IdRanges
from ticketloom.plans.closed import with_closed_flag
from ticketloom.session import materialize
from ticketloom.sources.reduced import AggregateTable
from ticketloom.sources.stored import StoredTable
from ticketloom.sources.tracker import SCHEMAS, Tracker
from ticketloom.streaming.feeds import StreamJob, is_new_batch

BOARD_FIELDS = ("milestone", "status", "type", "remaininghours")

# New ticket records contain the field values at creation.
NEW_TICKETS_SCHEMA = ", ".join(
    ["id bigint", *(f"{name} string" for name in BOARD_FIELDS)]
)


class BoardStream(StreamJob):
    """Maintains the board from a feed of new tickets and a feed of changes, in any arrival order.

    Each ticket's latest values are stored, even if its creation event has not arrived yet. A batch
    retracts its tickets from their old groups and adds them to their new ones. Each group stores a
    ticket count per hours value, so only integers are subtracted and sums have no floating-point drift.
    """

    def __init__(self, tracker: Tracker, folder: str):
        super().__init__(tracker, folder)
        aggregations = [F.max(name).alias(name) for name in ("created", *BOARD_FIELDS)]
        self._tickets = AggregateTable(
            tracker.spark, f"{folder}/tickets", ["id"], aggregations
        )
        self._tallies = StoredTable(tracker.spark, f"{folder}/tallies")
        self._board = StoredTable(tracker.spark, f"{folder}/board")
        self.appended_tables = [self._tickets]

    @property
    def feed_schemas(self) -> Sequence[str]:
        return [NEW_TICKETS_SCHEMA, SCHEMAS["ticket_change"]]

    def prepare(self, tickets: DataFrame, changes: DataFrame) -> DataFrame:
        """Union both feeds as per-field (time, value) structs. Initial values sort before any change."""
        initial = (
            f"struct({MIN_EPOCH_MICROS}L as time, {name} as value) as {name}"
            for name in BOARD_FIELDS
        )
        changed = (
            f"if(field = '{name}', struct(time, newvalue as value), null) as {name}"
            for name in BOARD_FIELDS
        )
        updates = changes.filter(F.col("field").isin(*BOARD_FIELDS)).selectExpr(
            "ticket", "false", *changed
        )
        return tickets.selectExpr("id", "true as created", *initial).union(updates)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(batch_id, self._tickets.stored):
            return
        events = materialize(self._tickets.reduce(batch))
        # Write the ticket state last, since the counts depend on the state from before this batch.
        if is_new_batch(batch_id, self._tallies):
            self._tallies.replace(self._moved_tallies(events), batch_id=batch_id)
        if is_new_batch(batch_id, self._board):
            totals = (
                self._tallies.read()
                .groupBy("milestone", "status")
                .agg(
                    F.sum("tickets").alias("tickets"),
                    F.expr("sum(if(closed, 0, tickets)) as open_tickets"),
                    F.expr("sum(hours * tickets) as remaininghours"),
                )
            )
            self._board.replace(totals, batch_id=batch_id)
        self._tickets.add(events, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._board.read()

    def _tallied(self, tickets: DataFrame, sign: int) -> DataFrame:
        values = tickets.filter("created").selectExpr(
            "id", *(f"{name}.value as {name}" for name in BOARD_FIELDS)
        )
        hours = F.coalesce(plain_number("remaininghours"), F.lit(0.0))
        return with_closed_flag(values, self.tracker).select(
            "milestone",
            "status",
            "closed",
            hours.alias("hours"),
            F.lit(sign).alias("tickets"),
        )

    def _moved_tallies(self, events: DataFrame) -> DataFrame:
        if self._tickets.stored.exists:
            before = materialize(
                self._tickets.read_for(events.select("id"), IdRanges.around(events))
            )
            after = self._tickets.reduce(before.unionByName(events))
            counts = (
                self._tallies.read()
                .unionByName(self._tallied(before, -1))
                .unionByName(self._tallied(after, 1))
            )
        else:
            counts = self._tallied(events, 1)
        totals = counts.groupBy("milestone", "status", "closed", "hours").agg(
            F.sum("tickets").alias("tickets")
        )
        return totals.filter("tickets > 0")
