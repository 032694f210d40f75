"""Tests for incremental reads of rows appended to a table."""

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.rows import arrow_table
from tests.scans import get_scan_row_counts
from ticketloom.sources.growth import get_rows_added_since
from ticketloom.sources.stored import StoredTable


@pytest.fixture
def table_with(spark, tmp_path):
    """Return a function that writes a Parquet file with the given modification time and reloads the table."""
    table_dir = tmp_path / "all tickets"
    table_dir.mkdir()

    def write_and_reload(name, ids, written):
        pq.write_table(
            arrow_table("id bigint", [(id,) for id in ids]), table_dir / name
        )
        os.utime(table_dir / name, (written, written))
        return spark.read.parquet(str(table_dir))

    return write_and_reload


def test_only_new_files_are_read(table_with):
    initial_df = table_with("part [1]", range(1_000), written=100)
    added_df, checkpoint = get_rows_added_since(initial_df, None)
    assert (
        added_df is None and get_rows_added_since(initial_df, checkpoint)[0].isEmpty()
    )

    added_df, _ = get_rows_added_since(
        table_with("part [2]", [-1], written=101), checkpoint
    )
    assert_rows_equal(added_df, [(-1,)])
    assert get_scan_row_counts(added_df) == [1]


@pytest.mark.parametrize(
    ("name", "written"),
    [("known", 101), ("copied with its date", 99), ("same instant", 100)],
)
def test_rewritten_and_backdated_files_invalidate_checkpoint(table_with, name, written):
    _, checkpoint = get_rows_added_since(table_with("known", [1], written=100), None)
    assert get_rows_added_since(table_with(name, [2], written), checkpoint)[0] is None


def test_incremental_read_requires_plain_file_scan(spark, table_with):
    df = table_with("known", [1, 2], written=100)
    _, checkpoint = get_rows_added_since(df, None)
    for derived_df in (df.filter("id = 1"), df.union(spark.range(3)), spark.range(3)):
        assert get_rows_added_since(derived_df, checkpoint) == (None, None)


def test_appends_to_stored_table_are_detected(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(5))
    _, checkpoint = get_rows_added_since(table.read(), None)
    table.append(spark.range(5, 7))
    assert_rows_equal(get_rows_added_since(table.read(), checkpoint)[0], [(5,), (6,)])
