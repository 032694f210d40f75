"""File stream sources and the base class for the jobs that consume them."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.times import to_epoch_micros
from ticketloom.sources.reduced import AggregateTable
from ticketloom.sources.stored import StoredTable
from ticketloom.sources.tracker import SCHEMAS, Tracker


@dataclass(frozen=True)
class Feed:
    """A directory of incoming Parquet files, read oldest first, ``files_per_batch`` at a time.

    Without a trigger ``interval``, a job processes the available files and returns, and the next call
    resumes from the checkpoint. With an interval such as '1 minute', it keeps running.
    """

    path: str
    files_per_batch: int = 1_000
    interval: str | None = None


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables, offsets and state under ``folder``.

    Spark may replay the last micro-batch after a restart. To keep writes idempotent, each table commits
    ``batch_id`` in its metadata, and :func:`is_new_batch` is checked before a batch is applied to it.
    """

    source_table = "ticket_change"
    output_mode = "append"

    def __init__(self, tracker: Tracker, folder: str):
        self.tracker = tracker
        self.folder = folder
        self.appended_tables: Sequence[StoredTable | AggregateTable] = ()

    @property
    def feed_schemas(self) -> Sequence[str]:
        """The schema of each input feed."""
        return [SCHEMAS[self.source_table]]

    def follow(self, *feeds: Feed) -> None:
        """Process new files from ``feeds``, refreshing the tracker before each micro-batch."""

        def read_feed(feed: Feed, schema: str) -> DataFrame:
            reader = self.tracker.spark.readStream.schema(schema)
            return reader.options(
                maxFilesPerTrigger=feed.files_per_batch, recursiveFileLookup=True
            ).parquet(feed.path)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.tracker = self.tracker.reopened()
            self.apply(batch, batch_id)

        stream = self.prepare(
            *(
                read_feed(*source)
                for source in zip(feeds, self.feed_schemas, strict=True)
            )
        )
        trigger = (
            {"processingTime": feeds[0].interval}
            if feeds[0].interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        ).awaitTermination()

    def compact(self) -> None:
        """Compact the directories appended by earlier batches so later batches have fewer to open.

        Run this on a schedule, between calls to :meth:`follow`.
        """
        for table in self.appended_tables:
            table.compact()

    def prepare(self, df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to :meth:`apply`."""
        return df

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored output."""


def is_new_batch(batch_id: int, table: StoredTable) -> bool:
    """Return True if this batch has not yet been committed to ``table``."""
    return batch_id > table.notes.get("batch_id", -1)


def compute_watermark(
    batch: DataFrame, delay: int, as_of: datetime | None
) -> int | None:
    """Return the batch's latest arrival time minus ``delay`` in epoch microseconds, or None for an empty batch.

    The result is capped at ``as_of`` (default: now), so a bad arrival time cannot advance it into the future.
    """
    max_arrived = batch.agg(F.max("arrived")).first()[0]
    return (
        None
        if max_arrived is None
        else min(max_arrived - delay, to_epoch_micros(as_of or datetime.now(UTC)))
    )
