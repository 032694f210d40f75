"""Helpers for building tracker table rows in tests."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ticketloom.functions.times import SECOND, to_epoch_micros
from ticketloom.sources.tracker import SCHEMAS, TICKET_COLUMNS

_TYPES = {"bigint": pa.int64(), "string": pa.string()}


def at(timestamp: str | int) -> int:
    """Convert an ISO timestamp in UTC to epoch microseconds. Integers are returned unchanged."""
    return (
        timestamp
        if isinstance(timestamp, int)
        else to_epoch_micros(datetime.fromisoformat(timestamp))
    )


def ticket(id: int, created: str | int, **fields: object) -> tuple:
    """Build a ticket row. Unspecified fields are null, except ``changetime``, which defaults to ``created``."""
    values = {"id": id, "time": at(created), "changetime": at(created), **fields}
    return tuple(values.get(name) for name in TICKET_COLUMNS)


def change(
    id: int,
    timestamp: str | int,
    field: str,
    old: str | None,
    new: str | None,
    delay: int = SECOND,
) -> tuple:
    """Build a change log row that arrives ``delay`` microseconds after its event time."""
    return id, at(timestamp), field, old, new, at(timestamp) + delay


def work(id: int, timestamp: str | int, hours: float) -> tuple:
    """Build a work log row."""
    return id, at(timestamp) // SECOND, round(hours * 3600)


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` and a DDL schema of bigint and string columns."""
    arrow_schema = pa.schema(
        (name, _TYPES[dtype])
        for name, dtype in (column.split() for column in schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tracker tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.pop(name, [])),
            folder / f"{name}.parquet",
            row_group_size=5_000,
        )
    assert not tables, f"not tracker tables: {list(tables)}"
    return str(folder)
