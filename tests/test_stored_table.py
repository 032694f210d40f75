"""Test that stored tables commit atomically and intermediate results are written to the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_tables_equal
from ticketloom import Tracker
from ticketloom.operators.ranges import IdRanges
from ticketloom.session import materialize, get_shared_dir
from ticketloom.sources.reduced import AggregateTable
from ticketloom.sources.stored import StoredTable


def numbers(spark, *ids):
    df = spark.range(1).select(F.explode(F.lit(list(ids))).alias("id"))
    return df.withColumn("part", F.expr("nullif(id % 3, 0)"))


def test_append_and_replace_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by=["part"])
    table.append(numbers(spark, 1, 2, 3), step=1, first=True)
    table.append(numbers(spark, 4))
    first_partition_dir, second_partition_dir = table.folders(
        lambda partition: partition["part"] == "1"
    )
    table.replace(numbers(spark, 7), lambda partition: partition["part"] == "1", step=3)

    reopened = StoredTable(spark, tmp_path, partition_by=["part"])
    assert_rows_equal(reopened.read(), [(2, 2), (3, None), (7, 1)])
    assert_rows_equal(
        reopened.read(lambda partition: partition["part"] is None), [(3, None)]
    )
    assert reopened.notes == {"step": 3, "first": True}
    assert reopened.unused_folders() == [
        first_partition_dir,
        second_partition_dir.removesuffix("/part=1"),
    ]


def test_schema_change_is_allowed_on_replace_but_not_append(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "with space")
    table.append(numbers(spark, 1))
    renamed_df = numbers(spark, 2).withColumnRenamed("part", "odd.name`")
    with pytest.raises(ValueError, match="odd.name`, part"):
        table.append(renamed_df)
    table.replace(renamed_df)
    assert_tables_equal(table.read(), renamed_df)


@pytest.mark.parametrize(
    ("options", "codec"), [(None, "ZSTD"), ({"compression": "snappy"}, "SNAPPY")]
)
def test_compression_defaults_to_zstd_and_is_configurable(
    spark, tmp_path, options, codec
):
    StoredTable(spark, tmp_path, options=options).replace(
        numbers(spark, 1, 2).coalesce(1)
    )
    (file,) = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec


def test_opens_latest_version(spark, tmp_path):
    for version in range(1, 8):
        StoredTable(spark, tmp_path).replace(numbers(spark, version))
        assert StoredTable(spark, tmp_path).version == version


def test_failed_or_interrupted_write_leaves_table_unchanged(
    spark, tmp_path, stop_before_publishing
):
    table = StoredTable(spark, tmp_path / "table")
    table.replace(numbers(spark, 1))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            numbers(spark, 1, 2).withColumn(
                "id", F.expr("if(id = 2, raise_error('broken row'), id)")
            )
        )
    stop_before_publishing("table")
    with pytest.raises(InterruptedError):
        table.replace(numbers(spark, 5))
    assert_rows_equal(StoredTable(spark, tmp_path / "table").read(), [(1, 1)])


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.append(numbers(spark, 1))
    with pytest.raises(FileExistsError, match="another run"):
        second_writer.append(numbers(spark, 1))
    assert_rows_equal(StoredTable(spark, tmp_path).read(), [(1, 1)])


def test_replace_does_not_delete_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    table = StoredTable(spark, tmp_path)
    table.replace(numbers(spark, 1))
    snapshot_df = table.read()
    original_files = set(tmp_path.rglob("*"))
    table.replace(snapshot_df.withColumn("id", F.col("id") + 1))
    assert original_files < set(tmp_path.rglob("*"))
    assert_rows_equal(snapshot_df, [(1, 1)])


def test_compact_merges_only_fragmented_partitions_and_marks_old_dirs_unused(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path, partition_by=["part"])
    table.append(spark.range(3).selectExpr("id", "nullif(id, 0) as part"), batch_id=0)
    table.append(
        spark.range(3, 5).selectExpr("id", "nullif(id - 3, 0) as part"), batch_id=1
    )
    original_dirs = set(table.folders())

    for _ in range(2):
        table = StoredTable(spark, tmp_path)
        table.compact()
    assert (table.version, table.notes, len(table.folders())) == (3, {"batch_id": 1}, 3)
    assert_rows_equal(table.read(), [(0, None), (1, 1), (2, 2), (3, None), (4, 1)])
    unused_dirs = {
        path
        for path in [*original_dirs, *table.folders()]
        if path.startswith(tuple(table.unused_folders()))
    }
    assert len(unused_dirs) == 4 and unused_dirs == original_dirs - set(table.folders())


def test_missing_tables_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table has been stored"):
        StoredTable(spark, tmp_path).read()
    with pytest.raises(FileNotFoundError, match="ticket, templates"):
        Tracker(spark, tmp_path, ticket_time=spark.range(0)).require(
            ["ticket", "ticket_time", "templates"]
        )


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file://")).is_relative_to(shared_dir) for file in files
    )


def test_shared_dir_has_no_local_fallback_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_aggregate_table_appends_batches_and_compacts_only_on_request(spark, tmp_path):
    for batch_id in range(4):
        table = AggregateTable(spark, tmp_path, ["id"], [F.sum("n").alias("n")])
        table.add(
            spark.range(batch_id, batch_id + 2).selectExpr("id", "1L as n"),
            batch_id=batch_id,
        )
    target_ids = spark.range(3, 20)
    for dir_count, row_count in ((4, 8), (1, 5)):
        assert (len(table.stored.folders()), table.stored.read().count()) == (
            dir_count,
            row_count,
        )
        assert_rows_equal(
            table.read(), [(id, 1 if id in (0, 4) else 2) for id in range(5)]
        )
        assert_rows_equal(
            table.read_for(target_ids, IdRanges.around(target_ids)), [(3, 2), (4, 1)]
        )
        table.compact()
    assert (table.stored.version, table.stored.notes) == (5, {"batch_id": 3})


def test_reopened_tracker_reads_new_files_and_keeps_table_overrides(spark, tmp_path):
    def add_ticket(id):
        spark.range(id, id + 1).write.mode("append").parquet(
            f"{tmp_path}/ticket.parquet"
        )

    add_ticket(1)
    base_tracker = Tracker(spark, tmp_path)
    assert base_tracker.tickets.count() == 1
    tracker = base_tracker.with_tables(ticket_time=spark.range(5))
    add_ticket(2)
    assert (
        tracker.tickets.count(),
        tracker.reopened().tickets.count(),
        tracker.reopened().work.count(),
    ) == (1, 2, 5)
