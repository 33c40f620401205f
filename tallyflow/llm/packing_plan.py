"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, Combinatorica 1981).

The plan is built from a histogram of lengths and gives the number of sequences for each packing
pattern. Plan size and running time depend on the capacity, not on the number of documents.

1. Sort the large lengths, split them into groups of equal cardinality, and round each up to its
   group's maximum. This leaves a small number of distinct sizes.
2. Solve a linear program to choose how often to use each configuration of those sizes.
3. Replace the rounded sizes with the actual lengths, which are guaranteed to fit.
4. Use best-fit decreasing to place the small lengths, along with the few large ones left over
   after rounding the LP solution down.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-9
_SMALLEST_PIVOT = 1e-6
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 20


@dataclass(frozen=True)
class PackingPattern:
    """An ordered tuple of piece ``lengths`` and the ``count`` of sequences that use it."""

    lengths: tuple[int, ...]
    count: int


class _Stock:
    """A run-length encoded queue of piece lengths, in descending order."""

    def __init__(self, runs=()):
        self.runs = deque(runs)

    @property
    def total(self) -> int:
        return sum(count for _, count in self.runs)

    def take(self, n_pieces: int) -> "_Stock":
        taken = _Stock()
        while n_pieces and self.runs:
            length, count = self.runs.popleft()
            if count > n_pieces:
                self.runs.appendleft((length, count - n_pieces))
            taken.runs.append((length, min(count, n_pieces)))
            n_pieces -= min(count, n_pieces)
        return taken


def _round_up_sizes(large_pieces: _Stock, n_groups: int) -> dict[int, _Stock]:
    """Group the pieces by rounded-up size, largest first."""
    cardinality = -(-large_pieces.total // n_groups)
    groups = defaultdict(_Stock)
    while large_pieces.runs:
        group = large_pieces.take(cardinality)
        groups[group.runs[0][0]].runs.extend(group.runs)
    return groups


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the count of each size that maximizes the total dual price."""
    best_value = np.zeros(2 * capacity + 1)
    choice = np.zeros(capacity + 1, int)
    best_value[capacity + 1 :] = (
        -np.inf
    )  # Negative (infeasible) capacities index into this range.
    positive_idx = np.flatnonzero(prices > _TOLERANCE)
    min_size = sizes[positive_idx].min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        values = (
            best_value[capacities[:, None] - sizes[positive_idx]] + prices[positive_idx]
        )
        best_value[capacities], choice[capacities] = (
            values.max(axis=1),
            positive_idx[values.argmax(axis=1)],
        )
    configuration = np.zeros(len(sizes), int)
    free_space = capacity
    while free_space >= min_size:
        configuration[choice[free_space]] += 1
        free_space -= sizes[choice[free_space]]
    return configuration


class _SimplexBasis:
    """A simplex basis: one configuration per size, in amounts that meet the demand exactly."""

    def __init__(self, demand: np.ndarray):
        self.configurations = np.identity(len(demand), int)
        self.uses = demand.astype(float)
        self.prices = np.ones(len(demand))
        self._inverse = np.identity(len(demand))

    def bring_in(self, configuration: np.ndarray, eligible_rows: np.ndarray) -> int:
        """Pivot ``configuration`` into the basis and return the row chosen by the ratio test."""
        nonzero = np.flatnonzero(configuration)
        direction = (self._inverse[:, nonzero] * configuration[nonzero]).sum(axis=1)
        candidates = np.flatnonzero(eligible_rows & (direction > _SMALLEST_PIVOT))
        row = candidates[np.argmin(self.uses[candidates] / direction[candidates])]
        pivot = self._inverse[row] / direction[row]
        step = self.uses[row] / direction[row]
        affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot)
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.prices += (1 - direction.sum()) * pivot
        self._inverse[row], self.uses[row], self.configurations[row] = (
            pivot,
            step,
            configuration,
        )
        return row


def _solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> _SimplexBasis:
    """Solve the LP by column generation from a greedy initial basis (Gilmore and Gomory, 1961)."""
    basis = _SimplexBasis(demand)
    unmet = np.ones(len(sizes), bool)
    while unmet.any():
        greedy_config = np.zeros(len(sizes), int)
        free_space = capacity
        while len(feasible := np.flatnonzero(unmet & (sizes <= free_space))):
            greedy_config[feasible[0]], free_space = divmod(
                free_space, sizes[feasible[0]]
            )
        unmet[basis.bring_in(greedy_config, unmet)] = False
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        entering_config = _solve_pricing_knapsack(sizes, basis.prices, capacity)
        # The objective divided by the highest configuration price is a lower bound on the optimum.
        objective = basis.uses.sum()
        if objective - objective / (basis.prices * entering_config).sum() < max(
            1, objective * _OPTIMALITY_GAP
        ):
            break
        basis.bring_in(entering_config, ~unmet)
    return basis


def _round_down_solution(
    basis: _SimplexBasis, demand: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each configuration with its count rounded down and capped by the remaining demand."""
    remaining = demand.copy()
    for configuration, uses in zip(basis.configurations, basis.uses):
        nonzero = np.flatnonzero(configuration)
        count = int(
            min(uses + _SMALLEST_PIVOT, *(remaining[nonzero] // configuration[nonzero]))
        )
        remaining -= count * configuration
        yield configuration, count


def _slots_to_patterns(slots: list[_Stock]) -> Iterator[PackingPattern]:
    """Zip slots with equal piece counts into patterns. Each sequence gets one piece per slot."""
    while slots[0].runs:
        count = min(slot.runs[0][1] for slot in slots)
        yield PackingPattern(
            tuple(slot.take(count).runs[0][0] for slot in slots), count
        )


def best_fit_decreasing(
    patterns: list[PackingPattern], histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one."""
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity + 1)]

    def add_pattern(lengths: tuple[int, ...], count: int) -> None:
        if lengths and count:
            by_free_space[capacity - sum(lengths)].append(
                PackingPattern(lengths, count)
            )

    for pattern in patterns:
        add_pattern(pattern.lengths, pattern.count)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            best_fit = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else PackingPattern((), remaining)
            )
            # A sequence that receives a piece stays the best fit until no more of this length fit.
            pieces_per_sequence = min(free_space // length, remaining)
            n_filled = min(best_fit.count, remaining // pieces_per_sequence)
            add_pattern(best_fit.lengths, best_fit.count - n_filled)
            add_pattern(best_fit.lengths + (length,) * pieces_per_sequence, n_filled)
            remaining -= n_filled * pieces_per_sequence
    return [pattern for patterns in by_free_space for pattern in patterns]


def _build_plan(
    histogram: Mapping[int, int], capacity: int, small_threshold: int, n_groups: int
) -> list[PackingPattern]:
    remaining = Counter(histogram)
    large_lengths = [
        length
        for length in sorted(histogram, reverse=True)
        if small_threshold < length < capacity
    ]
    groups = _round_up_sizes(
        _Stock((length, remaining.pop(length)) for length in large_lengths), n_groups
    )
    queues, patterns = list(groups.values()), []
    if groups:
        demand = np.array([queue.total for queue in queues])
        basis = _solve_lp_relaxation(np.array(list(groups)), demand, capacity)
        for configuration, count in _round_down_solution(basis, demand):
            slots = np.repeat(np.arange(len(queues)), configuration)
            patterns += _slots_to_patterns([queues[slot].take(count) for slot in slots])
    for queue in queues:
        for length, count in queue.runs:
            remaining[length] += count
    return best_fit_decreasing(patterns, remaining, capacity)


def plan_packing(
    histogram: Mapping[int, int], capacity: int, n_groups: int = 256
) -> list[PackingPattern]:
    """Plan the packing of ``histogram[length]`` pieces of each length from 1 to ``capacity``.

    The threshold between small and large pieces is a trade-off: rounding wastes some space on each
    large piece, while small pieces are only packed greedily. Several thresholds are tried, and the
    plan with the fewest sequences is returned.
    """
    # The lowest threshold allows far more configurations, so it uses half as many groups.
    groups_by_divisor = {8: -(-n_groups // 2), 4: n_groups, 3: n_groups, 2: n_groups}
    plans = (
        _build_plan(histogram, capacity, capacity // divisor, n)
        for divisor, n in groups_by_divisor.items()
    )
    return min(plans, key=lambda plan: sum(pattern.count for pattern in plan))
