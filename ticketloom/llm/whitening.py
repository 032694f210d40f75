"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Each task computes the scatter matrix of its partition, and a tree aggregation merges the results.
The covariance matrix is quadratic in the dimension, regardless of row count. Its eigenvectors are
computed by :mod:`ticketloom.llm.qdwh` and broadcast. The input vectors are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.arrays import lengths_to_offsets, from_lists, take_lists
from ticketloom.llm.qdwh import EPSILON, eigenpairs
from ticketloom.llm.tasks import Columns, map_batches, map_partitions

# Tree aggregation fan-in: the approximate maximum number of partial results merged by a task or the driver.
MERGED_AT_ONCE = 32

_MOMENTS_SCHEMA = (
    "count long, origin array<double>, sums array<double>, scatter array<double>"
)


@dataclass(frozen=True)
class Moments:
    """Mergeable statistics for a set of vectors: ``count``, ``sums`` and the mean-centred ``scatter`` matrix.

    One input vector, the ``origin``, is subtracted from all of them so that a common offset does
    not cause precision loss. Integer sums are exact as long as they stay below 2**53.
    """

    count: int
    origin: np.ndarray
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        """Compute the moments of the rows of ``vectors``, which may be empty."""
        origin = vectors[0] if len(vectors) else np.zeros(vectors.shape[1])
        shifted = vectors - origin
        sums = shifted.sum(axis=0)
        centred = shifted - sums / max(len(vectors), 1)
        return cls(len(vectors), origin, sums, centred.T @ centred)

    def merged(self, other: Self) -> Self:
        """Return the combined moments of ``self`` and ``other``."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        other_sums = other.sums + other.count * (other.origin - self.origin)
        mean_delta = other_sums / other.count - self.sums / self.count
        between_scatter = np.outer(mean_delta, mean_delta) * (
            self.count * other.count / count
        )
        return Moments(
            count,
            self.origin,
            self.sums + other_sums,
            self.scatter + other.scatter + between_scatter,
        )

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from ``vectors``."""
        return vectors - self.origin - self.sums / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (normalized by ``count``)."""
        return self.scatter / max(self.count, 1)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: training ``moments``, leading ``components`` as columns, and their ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.moments.covariance.trace() or 1.0)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of ``vectors``. Zero-variance components map to 0."""
        std_devs = np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        return self.moments.centred(vectors) @ self.components / std_devs


def _valid_vectors(lists: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``lists`` that consist of ``dimensions`` finite values, and those lists as a matrix."""
    offsets, values = from_lists(lists)
    is_valid = (np.diff(offsets) == dimensions) & (dimensions > 0)
    candidate_indices = np.flatnonzero(is_valid)
    matrix = take_lists(offsets, values, candidate_indices)[1].reshape(
        len(candidate_indices), dimensions
    )
    is_valid[candidate_indices] = np.isfinite(matrix).all(axis=1)
    return is_valid, matrix[is_valid[candidate_indices]]


def _merge_moments(partials: Iterable[Moments], dimensions: int) -> Iterator[Columns]:
    total = reduce(Moments.merged, partials, Moments.of(np.empty((0, dimensions))))
    if total.count:
        yield {
            "count": [total.count],
            "origin": [total.origin],
            "sums": [total.sums],
            "scatter": [total.scatter.ravel()],
        }


def _read_partial_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
    for batch in batches:
        for count, *list_fields in zip(*batch.columns):
            origin, sums, scatter = (field.values.to_numpy() for field in list_fields)
            yield Moments(count.as_py(), origin, sums, scatter.reshape(len(origin), -1))


def vector_moments(rows: DataFrame, column: str, dimensions: int) -> Moments:
    """Compute the moments of all vectors in ``column`` that consist of ``dimensions`` finite values."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _merge_moments(
            (Moments.of(_valid_vectors(batch[0], dimensions)[1]) for batch in batches),
            dimensions,
        )

    vectors = rows.select(F.col(column).cast("array<double>"))
    partials = map_partitions(vectors, aggregate_partition, _MOMENTS_SCHEMA)
    num_partitions = vectors.rdd.getNumPartitions()
    while num_partitions > MERGED_AT_ONCE:
        num_partitions = math.ceil(num_partitions / MERGED_AT_ONCE)
        partials = map_partitions(
            partials.repartition(num_partitions),
            lambda batches: _merge_moments(_read_partial_moments(batches), dimensions),
            _MOMENTS_SCHEMA,
        )
    return reduce(
        Moments.merged,
        _read_partial_moments(partials.toArrow().to_batches()),
        Moments.of(np.empty((0, dimensions))),
    )


def infer_dimensions(rows: DataFrame, column: str) -> int:
    """Return the most common length of the non-empty vectors (the largest on a tie), or 0 if there are none."""
    length_counts = (
        rows.select(F.size(column).alias("length"))
        .filter("length > 0")
        .groupBy("length")
        .count()
    )
    return length_counts.agg(
        F.expr("coalesce(max(struct(count, length)).length, 0)")
    ).first()[0]


def fit_whitening(
    rows: DataFrame,
    num_components: int | None = None,
    column: str = "embedding",
    dimensions: int | None = None,
) -> Whitening:
    """Fit a whitening model to ``column`` with up to ``num_components`` leading components (default: all).

    A vector is skipped if it is null, contains a null or non-finite value, or its length differs
    from ``dimensions`` (default: the most common length). Rows are not deduplicated. Components with
    equal variance form an arbitrary orthonormal basis of their subspace. Variances within rounding
    error of 0, such as when there are fewer vectors than dimensions, are set to 0. Empty input
    produces a zero-variance model.
    """
    moments = vector_moments(
        rows,
        column,
        infer_dimensions(rows, column) if dimensions is None else dimensions,
    )
    variances, eigenvectors = eigenpairs(moments.covariance, num_components)
    tolerance = 16 * len(eigenvectors) * EPSILON * variances.max(initial=0)
    return Whitening(
        moments, np.where(variances > tolerance, variances, 0.0), eigenvectors
    )


def _whiten_batch(batch: pa.RecordBatch, shared: Broadcast) -> Iterator[Columns]:
    model = shared.value
    is_valid, vectors = _valid_vectors(batch["vector"], len(model.components))
    offsets = pa.array(lengths_to_offsets(is_valid * len(model.variances)), pa.int32())
    whitened = pa.ListArray.from_arrays(
        offsets, model.apply(vectors).ravel(), mask=pa.array(~is_valid)
    )
    yield {"key": batch["key"], "whitened": whitened}


def whiten(
    rows: DataFrame, model: Whitening, column: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """Return each row's ``key`` (of any type) and its ``whitened`` vector, with one value per component.

    ``whitened`` is null for vectors that :func:`fit_whitening` would skip. Duplicate rows are
    preserved, keys may be null, and extra columns are ignored. Empty input returns no rows.
    """
    keyed_vectors = rows.select(
        F.col(key).alias("key"), F.col(column).cast("array<double>").alias("vector")
    )
    transform_batch = partial(
        _whiten_batch, shared=rows.sparkSession.sparkContext.broadcast(model)
    )
    schema = f"key {keyed_vectors.schema['key'].dataType.simpleString()}, whitened array<double>"
    return map_batches(keyed_vectors, transform_batch, schema).withColumnRenamed(
        "key", key
    )


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the covariance of :func:`whiten` output and the identity."""
    num_components = len(model.variances)
    return float(
        np.abs(
            vector_moments(whitened, "whitened", num_components).covariance
            - np.eye(num_components)
        ).max(initial=0)
    )
