"""Bin packing by bin completion (Korf, 2002; Schreiber and Korf, 2013), for a bounded set of items in one task.

The branch-and-bound search fills one bin at a time. It takes the longest remaining item and branches over the
undominated completions of its bin. A branch is pruned once its lower bound shows it cannot beat the incumbent.
Incumbents come from best-fit decreasing, applied first to all items and later to a branch's remaining items.
"""

from collections.abc import Iterator, Sequence

import numpy as np

Bin = Sequence[int]

# Maximum number of completions generated per batch. Each batch is tried in order of increasing waste.
_BATCH_SIZE = 256
# Minimum budget charged per batch: opening a branch costs about as much as evaluating this many completions.
_MIN_SEARCH_BUDGET = 16
# Rerun best-fit decreasing whenever the remaining token count drops to this fraction of its value at the last run.
_REPACK_FRACTION = 0.6


class RemainingLengths:
    """Multiset of the item lengths still to be packed. Sets of lengths are represented as integer bitmasks."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.capacity = capacity
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        self.present = sum(1 << int(length) for length in np.flatnonzero(self.counts))
        self.total = int(np.sum(lengths))
        self._small = np.arange((capacity + 1) // 2)

    def change(self, lengths: Bin, delta: int) -> None:
        """Remove the lengths (``delta=-1``) or restore them (``delta=1``)."""
        for length in lengths:
            old_count = self.counts[length]
            self.counts[length] = old_count + delta
            if old_count == 0 or old_count == -delta:
                self.present ^= 1 << length
        self.total += delta * sum(lengths)

    def fewest_bins(self) -> int:
        """Return a lower bound on the number of bins needed.

        Space left by items longer than half a bin counts as waste wherever smaller items cannot fill it.
        """
        n_small = len(self._small)
        cumulative_waste = np.cumsum(
            (self.counts[: -n_small - 1 : -1] - self.counts[:n_small]) * self._small
        )
        return -(-(self.total + int(cumulative_waste.max())) // self.capacity)

    def best_fit(self) -> list[Bin]:
        """Pack with best-fit decreasing: place each item, longest first, in the fullest bin it fits in."""
        bins = []
        bins_by_space = [[] for _ in range(self.capacity + 1)]
        space_mask = 0
        for length in np.repeat(np.arange(self.capacity + 1), self.counts)[
            ::-1
        ].tolist():
            if feasible_mask := space_mask >> length:
                free_space = length + (feasible_mask & -feasible_mask).bit_length() - 1
                target_bin = bins_by_space[free_space].pop()
                space_mask ^= (not bins_by_space[free_space]) << free_space
            else:
                free_space, target_bin = self.capacity, []
                bins.append(target_bin)
            target_bin.append(length)
            bins_by_space[free_space - length].append(target_bin)
            space_mask |= 1 << (free_space - length)
        return bins

    def fillings(self) -> Iterator[tuple[int, Bin]]:
        """Yield ``(waste, bin)`` completions for the longest item, trying longer items first.

        The output is a superset of the undominated completions.
        """
        return self._starting_with(self.present, self.capacity)

    def _starting_with(
        self, allowed_mask: int, free_space: int
    ) -> Iterator[tuple[int, Bin]]:
        longest = allowed_mask.bit_length() - 1
        for n_copies in range(min(self.counts[longest], free_space // longest), 0, -1):
            head = (longest,) * n_copies
            residual = free_space - n_copies * longest
            shorter_mask = allowed_mask & ((1 << min(longest, residual + 1)) - 1)
            while shorter_mask:
                for waste, tail in self._starting_with(shorter_mask, residual):
                    yield waste, head + tail
                # A shorter item in this position is dominated unless it leaves space for another item.
                max_length = residual - (
                    (shorter_mask & -shorter_mask).bit_length() - 1
                )
                shorter_mask &= (
                    1 << min(shorter_mask.bit_length() - 1, max_length + 1)
                ) - 1
            yield residual, head

    def dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether the completion is dominated.

        It is dominated if an excluded item fits in the free space, in place of one shorter item, or in place of
        several items whose total length is no greater than its own.
        """
        excluded_mask = self.present
        for length in set(completion):
            excluded_mask ^= (
                bool(self.counts[length] == completion.count(length)) << length
            )
        item_mask = subset_sums = 0
        for length in completion[1:]:
            subset_sums |= (subset_sums | item_mask) << length
            item_mask |= 1 << length
        longer_mask = (1 | item_mask | subset_sums) << 1 if waste else 0
        max_shift = 1
        while max_shift < waste:
            stride = min(max_shift, waste - max_shift)
            longer_mask |= longer_mask << stride
            max_shift += stride
        return bool((subset_sums | longer_mask) & excluded_mask)


class BinCompletion:
    """Branch-and-bound search that minimizes the number of bins within a budget of ``max_completions`` completions.

    The result is never worse than best-fit decreasing, and is optimal if the search finishes within the budget.
    """

    def __init__(self, lengths: Sequence[int], capacity: int, max_completions: float):
        self._stock = RemainingLengths(lengths, capacity)
        self._effort = max_completions

    def solve(self) -> list[Bin]:
        """Return the best packing found, as the item lengths in each bin."""
        remaining = self._stock
        incumbent = remaining.best_fit()
        lower_bound = remaining.fewest_bins()
        repack_threshold = remaining.total * _REPACK_FRACTION
        closed_bins, stack = [], [self._undominated()]
        while stack and len(incumbent) > lower_bound and self._effort > 0:
            if len(closed_bins) == len(stack):
                remaining.change(closed_bins.pop(), 1)
            completion = next(stack[-1], None)
            if completion is None:
                stack.pop()
                continue
            closed_bins.append(completion)
            remaining.change(completion, -1)
            if len(closed_bins) + remaining.fewest_bins() >= len(incumbent):
                continue
            if remaining.total <= repack_threshold:
                incumbent = min(incumbent, closed_bins + remaining.best_fit(), key=len)
                repack_threshold = remaining.total * _REPACK_FRACTION
            if remaining.total:
                stack.append(self._undominated())
        return (
            min(incumbent, closed_bins + remaining.best_fit(), key=len)
            if closed_bins
            else incumbent
        )

    def _undominated(self) -> Iterator[Bin]:
        completions = self._stock.fillings()
        while self._effort > 0:
            batch = []
            for waste, completion in completions:
                batch.append((waste, len(completion), completion))
                if not waste or len(batch) == _BATCH_SIZE:
                    break
            if not batch:
                return
            self._effort -= max(len(batch), _MIN_SEARCH_BUDGET)
            yield from (
                completion
                for waste, _, completion in sorted(batch)
                if not self._stock.dominated(completion, waste)
            )
