"""Publish stored tables to the catalog for SQL and OLAP tools that do not use this library.

Each published name is a view over an external table backed by the stored directories. The view selects
only active partitions, so readers switch between snapshots atomically and never see superseded rows.
"""

from collections.abc import Mapping, Sequence
from itertools import batched
from urllib.parse import quote, unquote

from ticketloom.functions.columns import quoted, quoted_name, quoted_text
from ticketloom.sources.stored import (
    NULL_PARTITION,
    PartitionPredicate,
    StoredTable,
    everything,
)

_SQL_NAMES_KEY = "sql_names"
_PARTITIONS_PER_STATEMENT = 500


def _get_partition_values(
    table: StoredTable, predicate: PartitionPredicate
) -> dict[str, dict[str, str | None]]:
    """Map each active directory matching ``predicate`` to its write ID and partition values."""
    write_ids = (
        path.rpartition("/write_id=")[2].split("/")[0] for path in table.folders()
    )
    partitions = zip(table.folders(), write_ids, table.partitions())
    return {
        path: {"write_id": write_id, **values}
        for path, write_id, values in partitions
        if predicate(values)
    }


def register_partitions(table: StoredTable, name: str) -> None:
    """Register the directories of ``table`` as partitions of the external table ``name``, creating it if needed."""
    spark = table.spark
    keys = ["write_id", *table.partition_by]
    column_types = {"write_id": "string"} | {
        field.name: field.dataType.simpleString() for field in table.schema
    }
    name = quoted_name(name)
    location = f"{table.path}/data"
    if spark.catalog.tableExists(name):
        if (
            dict(spark.sql(f"show tblproperties {name}").collect()).get("files_of")
            != table.path
        ):
            raise FileExistsError(
                f"the catalog's table {name} does not belong to {table.path}"
            )
        if dict(spark.table(name).dtypes) != column_types:
            # Dropping an external table does not delete its data files.
            spark.sql(f"drop table {name}")
    col_defs = ", ".join(
        f"{quoted(column)} {type_name}" for column, type_name in column_types.items()
    )
    spark.sql(
        f"""create table if not exists {name} ({col_defs}) using parquet partitioned by ({", ".join(map(quoted, keys))})
            location {quoted_text(location)} tblproperties (files_of = {quoted_text(table.path)})"""
    )

    def format_partition(path: str, values: Mapping[str, str | None]) -> str:
        spec = ", ".join(
            f"{quoted(key)} = {quoted_text(value or NULL_PARTITION)}"
            for key, value in values.items()
        )
        return f"partition ({spec}) location {quoted_text(path)}"

    for batch in batched(
        _get_partition_values(table, everything).items(), _PARTITIONS_PER_STATEMENT
    ):
        spark.sql(
            f"alter table {name} add if not exists {' '.join(format_partition(*entry) for entry in batch)}"
        )


def build_active_rows_sql(
    table: StoredTable, name: str, predicate: PartitionPredicate = everything
) -> str:
    """Build a subquery over the external table ``name`` that is equivalent to :meth:`StoredTable.read`."""
    keys = ", ".join(map(quoted, ["write_id", *table.partition_by]))
    active = [
        "/".join(filter(None, values.values()))
        for values in _get_partition_values(table, predicate).values()
    ]
    is_active = (
        f"concat_ws('/', {keys}) in ({', '.join(map(quoted_text, active))})"
        if active
        else "false"
    )
    return f"(select * from {quoted_name(name)} where {is_active})"


class PublishedTable(StoredTable):
    """A stored table that tracks its catalog views and refreshes them after every write.

    The views expose the columns listed in ``notes["columns"]``, or all columns by default.
    """

    def publish_as(self, name: str) -> None:
        """Publish the table as a view, e.g. ``catalog.database.history``, now if it exists or else on first write."""
        marker_file = f"{_SQL_NAMES_KEY}/{quote(name, safe='')}.name"
        if self.exists:
            self._update_view(name)
        if not self._folder.exists(marker_file):
            self._folder.create(marker_file, b"")

    def update_views(self) -> None:
        """Point all views at the current snapshot. They may be stale if a job stopped right after a write."""
        for marker_file in self._folder.names(_SQL_NAMES_KEY) if self.exists else []:
            if marker_file.endswith(".name"):
                self._update_view(unquote(marker_file.removesuffix(".name")))

    def _update_view(self, name: str) -> None:
        if database := name.rpartition(".")[0]:
            self.spark.sql(f"create database if not exists {quoted_name(database)}")
        columns = ", ".join(quoted(column) for column in self._shown_columns())
        self.spark.sql(
            f"create or replace view {quoted_name(name)} as {self._select(name, columns)}"
        )

    def _shown_columns(self) -> Sequence[str]:
        return self.notes.get("columns") or self.schema.names

    def _select(self, name: str, columns: str) -> str:
        register_partitions(self, f"{name}_files")
        return f"select {columns} from {build_active_rows_sql(self, f'{name}_files')}"

    def _publish(
        self, content: Mapping[str, object], notes: Mapping[str, object]
    ) -> None:
        super()._publish(content, notes)
        self.update_views()
