"""Cover a set of ids with a few ranges for predicate pushdown."""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 16

# Ids are first grouped into log-scale buckets; about 2,800 cover the full 64-bit range.
_BUCKETS_PER_E = 32


@dataclass(frozen=True)
class IdRanges:
    """Inclusive (min, max) id ranges in ascending order."""

    pairs: tuple[tuple[int, int], ...]

    @classmethod
    def around(cls, ids: DataFrame) -> Self:
        """Cover the ``id`` column with at most MAX_RANGES ranges, splitting at the widest gaps."""
        bucket = F.floor(F.asinh("id") * _BUCKETS_PER_E)
        bounds = sorted(
            (min_id, max_id)
            for _, min_id, max_id in ids.groupBy(bucket)
            .agg(F.min("id"), F.max("id"))
            .collect()
        )
        indices_by_gap = sorted(
            range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
        )
        splits = sorted(indices_by_gap[: MAX_RANGES - 1])
        segments = zip([0, *splits], [*splits, len(bounds)]) if bounds else []
        return cls(
            tuple((bounds[start][0], bounds[end - 1][1]) for start, end in segments)
        )

    def __bool__(self) -> bool:
        return bool(self.pairs)

    def hold(self, column: str) -> Column:
        """Return a predicate that is true when ``column`` falls within any of the ranges."""
        return reduce(
            or_, (F.col(column).between(*bounds) for bounds in self.pairs), F.lit(False)
        )
