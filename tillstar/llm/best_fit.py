"""Best-fit decreasing bin packing, planned from a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal free space. The plan therefore
assigns them in bulk, with the same result as placing items one by one (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). The plan size depends only on the capacity: each
length adds at most three bin ranges, and a bin holds under sqrt(2 * capacity) distinct lengths.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of items ``[first_item, end_item)`` to consecutive bins, ``per_bin`` in each.

    Items are numbered from 0 by decreasing length. ``filled`` is the space already used per bin.
    """

    length: int
    first_item: int
    end_item: int
    first_bin: int
    per_bin: int
    filled: int


class OpenBins:
    """Bin ranges indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        """Register ``bins``, each of which has ``free_space`` remaining."""
        if free_space and bins:
            self._by_room[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a bin range with the least free space that fits ``length``, in logarithmic time."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._by_room[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for ``counts[length]`` items of each length from 1 to ``capacity``."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    open_bins = OpenBins(capacity)
    num_placed = 0
    num_bins = 0
    for length in sorted(counts, reverse=True):
        end_item = num_placed + counts[length]
        while remaining := end_item - num_placed:
            new_bins = range(
                num_bins, num_bins + max(1, remaining // (capacity // length))
            )
            free_space, bins = open_bins.take_tightest(length) or (capacity, new_bins)
            num_bins = max(num_bins, bins.stop)
            # The best-fit bin remains the best fit as long as another item of this length fits.
            per_bin = min(free_space // length, remaining)
            used_bins = bins[: remaining // per_bin]
            first_item = num_placed
            num_placed = num_placed + len(used_bins) * per_bin
            yield Placement(
                length,
                first_item,
                num_placed,
                used_bins.start,
                per_bin,
                capacity - free_space,
            )
            open_bins.add(free_space, bins[len(used_bins) :])
            open_bins.add(free_space - per_bin * length, used_bins)
