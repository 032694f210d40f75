"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes and its append mode exposes files one by one, so a
job that fails midway leaves an inconsistent table. Here each write goes to a new directory and is
then committed with a small manifest that lists the directories making up the table::

    <table>/data/write_id=<id>/[<column>=<value>/]part-*.parquet
    <table>/versions/00000007.json

Files are never deleted; :meth:`StoredTable.unused_folders` lists what a retention job can remove.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ticketloom.operators.clustering import SMALL_PAGES
from ticketloom.session import session_setting
from ticketloom.sources.files import Folder

# Maps each partition column to the string value in its directory name, or None for null.
Partition = dict[str, str | None]
PartitionPredicate = Callable[[Partition], bool]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_log = logging.getLogger(__name__)


def everything(_: Partition) -> bool:
    return True


def nothing(_: Partition) -> bool:
    return False


def _parse_partition_path(folder: str) -> Partition:
    pairs = (segment.split("=", 1) for segment in folder.split("/")[2:])
    return {
        column: None if value == NULL_PARTITION else unquote(value)
        for column, value in pairs
    }


def _version_file(version: int) -> str:
    return f"versions/{version:08d}.json"


class StoredTable:
    """A table snapshot, pinned at construction and advanced by writes made through this instance.

    Writes use optimistic concurrency: if another writer commits first, the next write fails and
    leaves the table unchanged. A write's keyword arguments are stored in :attr:`notes` and committed
    atomically with its rows, which lets jobs track their progress.

    Files are sorted by ``sort_by`` and use small Parquet pages, so filters on those columns skip most
    rows. If ``partition_by`` or ``sort_by`` is omitted, the table's existing setting is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] | None = None,
        options: Mapping[str, object] | None = None,
        sort_by: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.options = {"compression": "zstd", **(options or {})}
        self._folder = Folder(spark, str(path))
        self.path = self._folder.url
        self.version = self._latest_version()
        self._published = {"folders": [], "notes": {}}
        if self.exists:
            self._published = json.loads(
                self._folder.read_text(_version_file(self.version))
            )
        self.partition_by = (
            self._published.get("partition_by", [])
            if partition_by is None
            else list(partition_by)
        )
        self.sort_by = (
            self._published.get("sort_by", []) if sort_by is None else list(sort_by)
        )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed, even an empty one."""
        return self.version > 0

    @property
    def schema(self) -> StructType:
        """The table schema, available even when the table is empty."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return StructType.fromJson(self._published["schema"])

    @property
    def notes(self) -> dict[str, object]:
        """Commit metadata, with the latest value for each key."""
        return self._published["notes"]

    def partitions(self) -> list[Partition]:
        """Return the partition values of each active directory without scanning any data."""
        return [_parse_partition_path(folder) for folder in self._published["folders"]]

    def folders(self, where: PartitionPredicate = everything) -> list[str]:
        """Return the paths of the table's data directories, for external readers."""
        return [
            f"{self.path}/{folder}"
            for folder in self._published["folders"]
            if where(_parse_partition_path(folder))
        ]

    def unused_folders(self) -> list[str]:
        """List directories of overwritten partitions and uncommitted writes. Call only while no job is writing."""
        active = set(self._published["folders"])
        active_writes = {folder.split("/")[1] for folder in active}
        unused = []
        for write in self._folder.names("data"):
            unused += (
                self._partition_folders(f"data/{write}")
                if write in active_writes
                else [f"data/{write}"]
            )
        return [f"{self.path}/{folder}" for folder in unused if folder not in active]

    def read(self, where: PartitionPredicate = everything) -> DataFrame:
        """Read the partitions matching ``where`` (all by default), pruning the rest before file listing."""
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*self.folders(where)).to(self.schema)

    def append(self, rows: DataFrame, **notes: object) -> None:
        """Append ``rows`` without rewriting existing files."""
        self.replace(rows, nothing, **notes)

    def replace(
        self, rows: DataFrame, where: PartitionPredicate = everything, **notes: object
    ) -> None:
        """Overwrite the partitions matching ``where`` (the whole table by default) with ``rows``."""
        self._store(rows, where, notes, constants={})

    def note(self, **notes: object) -> None:
        """Write ``notes`` to an existing table in a metadata-only commit."""
        self._publish(self._published, notes)

    def compact(self) -> None:
        """Rewrite partitions that appends have fragmented across multiple directories."""
        folder_counts = Counter(
            tuple(partition.values()) for partition in self.partitions()
        )

        def is_fragmented(partition: Partition) -> bool:
            return folder_counts[tuple(partition.values())] > 1

        if self.folders(is_fragmented):
            self.replace(
                self.read(is_fragmented).hint("rebalance", *self.partition_by),
                is_fragmented,
            )

    def _store(
        self,
        rows: DataFrame,
        where: PartitionPredicate,
        notes: Mapping[str, object],
        constants: Mapping[str, str],
    ) -> None:
        """Write and commit ``rows``. ``constants`` holds static values for leading partition columns they omit."""
        retained = [
            folder
            for folder in self._published["folders"]
            if not where(_parse_partition_path(folder))
        ]
        schema = StructType(
            [
                *rows.schema.toNullable(),
                *(StructField(name, StringType()) for name in constants),
            ]
        )
        if retained and (mismatched := set(schema.names) ^ set(self.schema.names)):
            raise ValueError(
                f"new and stored rows of {self.path} differ in columns: {', '.join(sorted(mismatched))}"
            )

        write_dir = f"data/write_id={self.version + 1:08d}-{uuid.uuid4().hex}"
        output_path = "/".join(
            [
                self.path,
                write_dir,
                *(f"{name}={value}" for name, value in constants.items()),
            ]
        )
        writer = rows.write
        dynamic_columns = self.partition_by[len(constants) :]
        if self.sort_by:
            writer = rows.sortWithinPartitions(
                *dynamic_columns, *self.sort_by
            ).write.options(**SMALL_PAGES)
        # Spark's default timestamp type, INT96, is larger and supports neither delta encoding nor statistics.
        with session_setting(
            rows.sparkSession,
            "spark.sql.parquet.outputTimestampType",
            "TIMESTAMP_MICROS",
        ):
            writer.options(**self.options).parquet(
                output_path, partitionBy=dynamic_columns or None
            )
        added = self._partition_folders(write_dir)
        layout = {
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            "sort_by": self.sort_by,
        }
        self._publish({**layout, "folders": retained + added}, notes)
        _log.info(
            "%s is at version %d: %d folders new, %d kept",
            self.path,
            self.version,
            len(added),
            len(retained),
        )

    def _publish(
        self, content: Mapping[str, object], notes: Mapping[str, object]
    ) -> None:
        manifest = {**content, "notes": {**self.notes, **notes}}
        self._folder.create_text(_version_file(self.version + 1), json.dumps(manifest))
        self.version, self._published = self.version + 1, manifest

    def _partition_folders(self, write_dir: str) -> list[str]:
        folders = [write_dir]
        for _ in self.partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._folder.names(parent)
                if "=" in name
            ]
        return folders

    def _latest_version(self) -> int:
        # Version numbers are contiguous, so a binary search avoids listing years of manifests.
        low, high = 0, 1
        while self._folder.exists(_version_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._folder.exists(_version_file(mid)) else (low, mid)
            )
        return low
