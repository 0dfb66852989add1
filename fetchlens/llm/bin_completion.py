"""Bin packing by bin completion; see Korf, "A New Algorithm for Optimal Bin Packing" (2002).

Best fit decreasing provides the initial incumbent. A depth-first search then fills one bin at a
time, starting from the largest remaining item. It branches only on undominated completions, and
prunes a branch when its waste so far plus a lower bound on future waste rules out using fewer bins.
Some partial solutions are also completed with best fit, which can improve the incumbent.

Items are stored as counts per size, and sets of sizes or sums as integer bitsets.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice

BinContents = tuple[int, ...]
# (size, count) pairs in descending order of size.
SizeCounts = list[tuple[int, int]]

# Maximum number of completions with equal waste to rank before trying the first one.
_MAX_CANDIDATES = 64
# Complete the current branch with best fit each time the unpacked size shrinks to this fraction.
_FINISH_AT = 0.8


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[BinContents]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << residual - size
    return [tuple(items) for items in bins]


def waste_lower_bound(counts: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the wasted space in bins holding an item larger than half a bin.

    This is the Martello-Toth bound: smaller items are assigned fractionally to the gaps they fit.
    """
    waste = carryover = 0
    for gap in range(1, (capacity + 1) // 2):
        carryover += gap * (counts[gap] - counts[capacity - gap])
        if carryover < 0:
            waste, carryover = waste - carryover, 0
    return waste


def complete_bins(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[BinContents]:
    """Pack items of size 1 to ``capacity``, using no more bins than best fit decreasing.

    The packing is optimal unless the search stops early after ``max_steps`` new completions.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.incumbent = best_fit_decreasing(sizes, capacity)
        self.bins: list[BinContents] = []
        self.unpacked = sum(sizes)
        self.counts = [0] * (capacity + 1)
        for size in sizes:
            self.counts[size] += 1

    def run(self) -> list[BinContents]:
        min_bins = -(
            -(self.unpacked + waste_lower_bound(self.counts, self.capacity))
            // self.capacity
        )
        stack = [self._fillings()]
        best_fit_threshold = _FINISH_AT * self.unpacked
        while stack and len(self.incumbent) > min_bins and self.steps_left > 0:
            if completion := next(stack[-1], None):
                self._close_bin(completion)
                if self.unpacked <= best_fit_threshold:
                    best_fit_threshold = _FINISH_AT * self.unpacked
                    self._finish_by_best_fit()
                if self.unpacked:
                    stack.append(self._fillings())
                    continue
            else:
                stack.pop()
            if self.bins:
                self._reopen_bin()
        return self.incumbent

    def _finish_by_best_fit(self) -> None:
        sizes = [size for size, count in enumerate(self.counts) for _ in range(count)]
        solution = self.bins + best_fit_decreasing(sizes, self.capacity)
        self.incumbent = min(self.incumbent, solution, key=len)

    def _close_bin(self, completion: BinContents) -> None:
        self.bins.append(completion)
        self.unpacked -= sum(completion)
        for size in completion:
            self.counts[size] -= 1

    def _reopen_bin(self) -> None:
        completion = self.bins.pop()
        self.unpacked += sum(completion)
        for size in completion:
            self.counts[size] += 1

    def _spare(self) -> int:
        """Return how much space the remaining bins can waste while still beating the incumbent."""
        return (
            len(self.incumbent) - 1 - len(self.bins)
        ) * self.capacity - self.unpacked

    def _fillings(self) -> Iterator[BinContents]:
        """Yield completions for the next bin, trying the previous one first as it needs no search."""
        previous = self.bins[-1] if self.bins else ()
        is_available = previous and all(
            self.counts[size] >= previous.count(size) for size in set(previous)
        )
        if is_available and self.capacity - sum(previous) <= self._spare():
            yield previous
        self.steps_left -= 1
        if waste_lower_bound(self.counts, self.capacity) <= self._spare():
            yield from (
                completion
                for completion in self._undominated_fillings()
                if completion != previous
            )

    def _undominated_fillings(self) -> Iterator[BinContents]:
        """Yield undominated completions containing the largest item, in order of increasing waste."""
        largest = next(
            size for size in range(self.capacity, 0, -1) if self.counts[size]
        )
        residual = self.capacity - largest
        size_counts = [
            (size, self.counts[size] - (size == largest))
            for size in range(residual, 0, -1)
        ]
        size_counts = [(size, count) for size, count in size_counts if count]
        sum_masks = _reachable_sums(size_counts, residual)
        for waste in range(residual + 1):
            subsets = _subsets_with_sum(
                size_counts, sum_masks, len(size_counts), residual - waste
            )
            ranked_subsets = sorted(
                islice(subsets, _MAX_CANDIDATES), key=self._scarcity
            )
            for subset in chain(ranked_subsets, subsets):
                if waste > self._spare() or self.steps_left <= 0:
                    return
                self.steps_left -= 1
                if not _is_dominated(subset, waste, size_counts):
                    yield (largest, *subset)

    def _scarcity(self, subset: BinContents) -> tuple[int, float]:
        """Return a sort key favouring few items and common sizes, to leave later bins more options."""
        supply_ratios = (self.counts[size] / subset.count(size) for size in set(subset))
        return len(subset), -min(supply_ratios, default=0)


def _reachable_sums(size_counts: SizeCounts, limit: int) -> list[int]:
    """Return a bitset of the subset sums up to ``limit`` for each prefix of ``size_counts``."""
    sum_masks, limit_mask = [1], (2 << limit) - 1
    for size, count in size_counts:
        reachable = sum_masks[-1]
        copies = min(count, limit // size)
        step = 1
        while copies > 0:
            reachable |= reachable << size * min(step, copies)
            copies, step = copies - step, 2 * step
        sum_masks.append(reachable & limit_mask)
    return sum_masks


def _subsets_with_sum(
    size_counts: SizeCounts, sum_masks: list[int], end: int, target: int
) -> Iterator[BinContents]:
    """Yield subsets of ``size_counts[:end]`` summing to ``target``, those avoiding small items first."""
    if target == 0:
        yield ()
    elif sum_masks[end] >> target & 1:
        for index, (smallest, count) in enumerate(size_counts[:end]):
            for copies in range(1, min(count, target // smallest) + 1):
                if sum_masks[index] >> (remainder := target - copies * smallest) & 1:
                    for larger_items in _subsets_with_sum(
                        size_counts, sum_masks, index, remainder
                    ):
                        yield larger_items + (smallest,) * copies


def _is_dominated(subset: BinContents, waste: int, size_counts: SizeCounts) -> bool:
    """Return whether an unused item can be added, or can replace items of no greater total size."""
    unused_mask = sum(
        1 << size for size, count in size_counts if count > subset.count(size)
    )
    single_item_sums = multi_item_sums = 0
    for size in subset:
        multi_item_sums |= (single_item_sums | multi_item_sums) << size
        single_item_sums |= 1 << size
    replaceable_sums = 1 | single_item_sums | multi_item_sums
    return bool(unused_mask & multi_item_sums) or any(
        unused_mask & replaceable_sums << gain for gain in range(1, waste + 1)
    )
