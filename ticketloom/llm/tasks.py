"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ticketloom
from ticketloom.llm.arrays import lengths_to_offsets
from ticketloom.session import new_scratch_path
from ticketloom.sources.files import Folder

# A task's intermediate arrays use tens of times this much memory.
SLICE_BYTES = 2 * 2**20

Columns = Mapping[str, np.ndarray | pa.Array | list]

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the ticketloom source to the executors so that it does not need to be installed there."""
    context = spark.sparkContext
    package_dir = Path(ticketloom.__file__).parent
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "package"))
    folder.create("ticketloom-source.zip", buffer.getvalue())
    context.addPyFile(f"{folder.url}/ticketloom-source.zip")
    _contexts_with_package.add(context)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def retain_freed_memory() -> None:
    """Make this process reuse memory freed by temporary arrays, avoiding repeated page faults.

    glibc malloc retains up to twice the size of the largest block freed so far, if that block is under 32 MB.
    """
    np.empty(31 * 2**20, np.uint8)


def slice_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batch``, each with at most SLICE_BYTES in ``column``, excluding its last row."""
    byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
    _, slice_starts = np.unique(byte_offsets // SLICE_BYTES, return_index=True)
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield the columns of ``schema``, keyed by name."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sliced_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to slices of ``df`` with about SLICE_BYTES in column ``sliced_by``, which must be non-null."""
    return map_batches(
        df, lambda batch: map(func, slice_batch(batch, sliced_by)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    group_index: Column,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of ``df``. The caller is responsible for bounding the group size.

    Groups are assigned to partitions round-robin by ``group_index``, which must be determined by
    ``keys``. Hash partitioning a few large groups would cause skew and leave some tasks idle.
    """
    ship_package(df.sparkSession)
    num_partitions = shuffle_partitions(df.sparkSession)
    return (
        df.withColumn(
            "_partition", F.pmod(group_index, F.lit(num_partitions)).cast("int")
        )
        .repartitionById(num_partitions, "_partition")
        .groupBy(*keys, "_partition")
        .applyInArrow(lambda group: func(group.drop_columns("_partition")), schema)
    )
