"""One island of a grouping genetic algorithm for bin packing.

Genes are whole bins rather than individual item assignments, so offspring inherit well-filled
bins (Falkenauer, "A hybrid grouping genetic algorithm for bin packing", 1996).
"""

from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
# Maximum number of bins injected per crossover and emptied per mutation.
_INJECTED_BINS = 32
_EMPTIED_BINS = 4


@dataclass(frozen=True)
class Packing:
    """A candidate solution: each item's bin assignment and each bin's fill level. No bin is empty."""

    bins: np.ndarray
    fills: np.ndarray

    @property
    def cost(self) -> tuple[int, int]:
        """Cost that favours fewer bins, then uneven fills, since a nearly empty bin is easier to eliminate."""
        return len(self.fills), -int(self.fills @ self.fills)


class Island:
    """Evolves a population of packings of the same items, using its own random number generator."""

    def __init__(self, lengths: np.ndarray, capacity: int, random: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = random
        self.fewest_bins = max(
            -(-int(self._lengths.sum()) // capacity),
            int((2 * self._lengths > capacity).sum()),
        )

    def best_fit(self, bins: np.ndarray, disorder: float = 0) -> Packing:
        """Pack unassigned items by best-fit decreasing. ``disorder`` adds random noise to the sort order."""
        bins, is_assigned = bins.astype(np.int64), bins != _UNASSIGNED
        bins[is_assigned] = (np.cumsum(np.bincount(bins[is_assigned]) > 0) - 1)[
            bins[is_assigned]
        ]
        residuals = self._capacity - np.bincount(
            bins[is_assigned], self._lengths[is_assigned]
        ).astype(np.int64)
        items = np.flatnonzero(~is_assigned)
        noisy_lengths = self._lengths[items] * self._random.lognormal(
            0, disorder, len(items)
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]

        usable_bins = np.flatnonzero(
            residuals >= self._lengths[items].min(initial=self._capacity)
        )
        open_bins = sorted(zip(residuals[usable_bins].tolist(), usable_bins.tolist()))
        num_bins = len(residuals)
        for item, length in zip(items.tolist(), self._lengths[items].tolist()):
            best_index = bisect_left(open_bins, (length, 0))
            residual, bin_id = (
                open_bins.pop(best_index)
                if best_index < len(open_bins)
                else (self._capacity, num_bins)
            )
            bins[item], num_bins = bin_id, max(num_bins, bin_id + 1)
            if residual > length:
                insort(open_bins, (residual - length, bin_id))
        return Packing(bins, np.bincount(bins, self._lengths).astype(np.int64))

    def crossover(self, receiver: Packing, donor: Packing) -> Packing:
        """Inject well-filled ``donor`` bins, drop receiver bins that overlap them, and repack the displaced items."""
        well_filled = np.flatnonzero(donor.fills >= np.median(donor.fills))
        # Prefer donor bins whose items are in underfilled bins of the receiver.
        mean_receiver_fills = np.bincount(
            donor.bins, receiver.fills[receiver.bins]
        ) / np.bincount(donor.bins)
        gains = (donor.fills - mean_receiver_fills)[well_filled] * self._random.random(
            len(well_filled)
        )
        selected_bins = well_filled[
            np.argsort(-gains)[: int(_INJECTED_BINS ** self._random.random())]
        ]
        is_injected = np.isin(donor.bins, selected_bins)
        is_displaced = np.isin(receiver.bins, receiver.bins[is_injected])
        inherited = np.where(is_displaced, _UNASSIGNED, receiver.bins)
        return self.best_fit(
            np.where(is_injected, donor.bins + len(receiver.fills), inherited)
        )

    def mutate(self, packing: Packing) -> Packing:
        """Empty a few bins, preferring underfilled ones, and repack their items in a perturbed order."""
        priorities = (self._capacity - packing.fills + 1) * self._random.exponential(
            size=len(packing.fills)
        )
        is_evicted = np.isin(packing.bins, np.argsort(-priorities)[:_EMPTIED_BINS])
        return self.best_fit(
            np.where(is_evicted, _UNASSIGNED, packing.bins), disorder=0.3
        )

    def evolve(
        self, initial_assignments: Iterable[np.ndarray], size: int, children: int
    ) -> list[Packing]:
        """Breed ``children`` offspring from ``initial_assignments`` and return the top ``size`` packings, best first.

        An undersized population is topped up with best-fit packings, the first in strictly decreasing
        length order. Stops early once a packing reaches the lower bound on the number of bins.
        """
        population: dict[tuple[int, int], Packing] = {}

        def add_to_population(packing: Packing) -> None:
            population.setdefault(packing.cost, packing)
            if len(population) > size:
                del population[max(population)]

        def is_solved() -> bool:
            return bool(population) and min(population)[0] <= self.fewest_bins

        for bins in sorted(initial_assignments, key=np.ndarray.tobytes):
            add_to_population(self.best_fit(bins))
        for i in range(len(population), size):
            if not is_solved():
                add_to_population(
                    self.best_fit(
                        np.full(len(self._lengths), _UNASSIGNED), disorder=i / size
                    )
                )
        for _ in range(children):
            if is_solved():
                break
            ranked = [population[cost] for cost in sorted(population)]
            first_rank, second_rank, donor_rank = self._random.integers(
                len(ranked), size=3
            )
            child = self.crossover(
                ranked[min(first_rank, second_rank)], ranked[donor_rank]
            )
            add_to_population(
                min(child, self.mutate(child), key=lambda packing: packing.cost)
            )
        return [population[cost] for cost in sorted(population)]
