"""Rollups over the cross product of dimension hierarchies."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Hierarchy:
    """Dimension levels ordered from coarse to fine, all derived from the fact column ``name``.

    ``has_all`` adds the All member, at depth 0, above the first level.
    """

    name: str
    levels: Mapping[str, Column]
    has_all: bool = True

    @property
    def depth_column(self) -> str:
        """The name of the output column holding the number of levels a row is grouped by."""
        return f"{self.name}_depth"

    def top(self, depth: int) -> "Hierarchy":
        """Return a copy truncated to the first ``depth`` levels."""
        return replace(self, levels=dict(list(self.levels.items())[:depth]))

    def cuts(self) -> list[list[str]]:
        """Return the grouping set for each depth."""
        level_names = list(self.levels)
        return [
            level_names[:depth]
            for depth in range(0 if self.has_all else 1, len(level_names) + 1)
        ]


def hierarchy_levels(hierarchies: Sequence[Hierarchy]) -> dict[str, Column]:
    """Return the levels of all ``hierarchies``, keyed by name."""
    return {
        name: level
        for hierarchy in hierarchies
        for name, level in hierarchy.levels.items()
    }


def subtotals(
    df: DataFrame, hierarchies: Sequence[Hierarchy], measure_cols: Sequence[str]
) -> DataFrame:
    """Sum ``measure_cols`` for every combination of depths in ``hierarchies``.

    ``df`` must contain the level columns and should be pre-aggregated to their finest grain,
    because each row is replicated once per grouping set. Levels below a row's depth are null;
    the depth columns distinguish these from null members.
    """
    grouping_sets = [
        list(chain(*combination))
        for combination in product(*(hierarchy.cuts() for hierarchy in hierarchies))
    ]
    depth_exprs = [
        (
            len(hierarchy.levels) - sum(F.grouping(level) for level in hierarchy.levels)
        ).alias(hierarchy.depth_column)
        for hierarchy in hierarchies
    ]
    grouped = df.groupingSets(grouping_sets, *hierarchy_levels(hierarchies))
    return grouped.agg(
        *depth_exprs, *(F.sum(name).alias(name) for name in measure_cols)
    )
