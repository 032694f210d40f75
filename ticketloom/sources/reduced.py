"""Incremental aggregate tables, where the cost of an update scales with the batch size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from ticketloom.operators.lookup import prefilter
from ticketloom.operators.ranges import IdRanges
from ticketloom.sources.stored import StoredTable


class AggregateTable:
    """A table of ``aggregates`` grouped by ``keys``, where the first key is a ticket ID.

    Each batch is pre-aggregated and appended, and the partial aggregates are merged on read. The
    aggregate expressions must therefore accept their own output as input, as sum and max do.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        aggregates: Sequence[Column],
    ):
        self.stored = StoredTable(spark, path, sort_by=keys)
        self._keys, self._aggregates = keys, aggregates

    def reduce(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key."""
        return df.groupBy(*self._keys).agg(*self._aggregates)

    def read(self) -> DataFrame:
        """Return the merged aggregates for all keys."""
        return self.reduce(self.stored.read())

    def read_for(self, tickets_df: DataFrame, id_ranges: IdRanges) -> DataFrame:
        """Return the aggregates for the distinct tickets in ``tickets_df``, skipping pages outside ``id_ranges``."""
        return self.reduce(
            prefilter(
                self.stored.read().filter(id_ranges.hold(self._keys[0])), tickets_df
            )
        )

    def add(self, batch_df: DataFrame, **notes: object) -> None:
        """Aggregate and append ``batch_df``, committing it atomically with the ``notes`` metadata."""
        self.stored.append(self.reduce(batch_df), **notes)

    def compact(self) -> None:
        """Compact the appended batches into one row per key."""
        if len(self.stored.folders()) > 1:
            self.stored.replace(self.read())
