"""Bin packing over a length histogram, using the configuration linear program (LP).

A configuration is a multiset of item lengths that fit in one sequence. The LP chooses the usage of
each configuration to cover all items with the fewest sequences (Gilmore and Gomory, 1961). It is
solved by multiplicative weights with column generation: a length's dual price rises while it is
under-covered and falls while it is over-covered, a configuration's usage grows while its value
exceeds the cost of one sequence and shrinks otherwise, and a knapsack subproblem finds the
highest-value configurations. The total price of all items divided by the highest configuration
value is a lower bound (Farley, 1990), and the search stops only when the objective is within
``OPTIMALITY_GAP`` of it. Time and memory depend on the capacity, not on the number of items.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np

# The (length, item count) pairs in one sequence, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# The LP objective exceeds the lower bound by at most this fraction, or by half a sequence.
OPTIMALITY_GAP = 0.001

# Log-space step sizes: usage updates scale with profit, and price updates with coverage shortfall.
# The updates are stable as long as the product of the two step sizes is below 1.
_USE_STEP, _PRICE_STEP = 20.0, 0.04
_STEPS_PER_KNAPSACK = 200
# A configuration starts at this fraction of its maximum usage and is pruned below ``_SEED**2``.
_SEED = 0.001

# Maximum fraction of a length's demand that one step of the initial greedy cover can take.
_GREEDY_STEP = 0.5
# In the greedy cover, fully covering a length multiplies its price by ``exp(-_GREEDY_DECAY)``.
_GREEDY_DECAY = 0.02
# The greedy cover reuses a configuration while its value is within this fraction of the best.
_SLACK = 0.005
# Greedy prices are slightly superlinear in length, which reserves short items for filling gaps.
_PRICE_POWER = 1.05


def plan_sequences(counts: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, giving every item exactly one slot.

    ``counts[n]`` is the number of items of length ``n``, and the last index is the capacity.
    Rounding can cost more than the LP saves, so an initial plan is kept if it uses fewer sequences.
    """
    initial_covers = _build_initial_covers(counts)
    usage = _refine_cover(initial_covers, counts)
    plans = [_round_solution(cover, counts) for cover in initial_covers]
    if usage not in initial_covers:
        floored, remaining = _allocate_integer_uses(usage, counts, math.floor)
        plans += [
            _round_solution(usage, counts),
            _round_solution(floored + _greedy_cover(np.array(remaining)), counts),
        ]
    return min(plans, key=Counter.total)


def solve_relaxation(counts: np.ndarray) -> Counter[Configuration]:
    """Solve the LP relaxation to within ``OPTIMALITY_GAP`` and return the fractional usage."""
    return _refine_cover(_build_initial_covers(counts), counts)


def _build_initial_covers(counts: np.ndarray) -> list[Counter[Configuration]]:
    return [_greedy_cover(counts), add_by_best_fit(Counter(), counts.tolist())]


def _greedy_cover(counts: np.ndarray) -> Counter[Configuration]:
    """Greedily cover all demand with the highest-value configurations at nearly fixed prices."""
    demands = counts.tolist()
    uncovered = (counts > 0).astype(float).tolist()
    prices = ((counts > 0) * np.arange(len(counts)) ** _PRICE_POWER).tolist()
    usage: Counter[Configuration] = Counter()
    while any(prices):
        values, choices = solve_unbounded_knapsack(np.array(prices))
        min_value = (1 - _SLACK) * values[-1]
        for config in _iter_best_configurations(
            np.array(prices), values, choices, min_value
        ):
            while all(prices[length] for length, _ in config) and (
                sum(prices[length] * copies for length, copies in config) >= min_value
            ):
                amount = min(
                    min(_GREEDY_STEP, uncovered[length]) * demands[length] / copies
                    for length, copies in config
                )
                usage[config] += amount
                for length, copies in config:
                    fraction = amount * copies / demands[length]
                    uncovered[length] -= fraction
                    prices[length] *= math.exp(-_GREEDY_DECAY * fraction) * (
                        uncovered[length] > 1e-12
                    )
    return usage


def _refine_cover(
    initial_covers: list[Counter[Configuration]], counts: np.ndarray
) -> Counter[Configuration]:
    """Update prices and usage until a cover is provably within ``OPTIMALITY_GAP`` of optimal."""
    demands = counts.tolist()
    base_prices = (counts > 0) * np.linspace(0, 1, len(counts))
    best = min(initial_covers, key=Counter.total)
    lower_bound = base_prices @ counts
    prices = base_prices
    usage = Counter(
        {
            config: n / len(initial_covers)
            for config, n in sum(initial_covers, Counter()).items()
        }
    )
    while counts.any():
        values, choices = solve_unbounded_knapsack(prices)
        lower_bound = max(lower_bound, prices @ counts / values[-1])
        if best.total() - lower_bound <= max(OPTIMALITY_GAP * lower_bound, 0.5):
            break
        for config in _iter_best_configurations(prices, values, choices, floor=1):
            usage[config] = max(usage[config], _SEED * _max_uses(config, demands))
        usage, prices = _run_multiplicative_weights(
            usage, np.maximum(prices, OPTIMALITY_GAP / 10 * base_prices), counts
        )
        usage = Counter(
            {
                config: n
                for config, n in usage.items()
                if n >= _SEED**2 * _max_uses(config, demands)
            }
        )
        best = min(best, _complete_cover(usage, counts), key=Counter.total)
    return best


def _run_multiplicative_weights(
    usage: Counter[Configuration], prices: np.ndarray, counts: np.ndarray
) -> tuple[Counter[Configuration], np.ndarray]:
    """Run multiplicative weights updates and return the mean usage and prices.

    Price updates use coverage extrapolated one step ahead to keep usage and prices from oscillating.
    """
    config_idx, lengths, copies = np.array(
        [(idx, *pair) for idx, config in enumerate(usage) for pair in config]
    ).T.copy()
    coefficients = copies / counts[lengths]
    has_demand = counts > 0
    amounts = np.array(list(usage.values()), float)
    prev_coverage = np.bincount(
        lengths, amounts[config_idx] * coefficients, len(counts)
    )
    mean_amounts = np.zeros(len(usage))
    mean_prices = np.zeros(len(counts))
    for _ in range(_STEPS_PER_KNAPSACK):
        profits = np.bincount(config_idx, prices[lengths] * copies) - 1
        amounts = amounts * np.exp((_USE_STEP * profits).clip(-1, 1))
        coverage = np.bincount(lengths, amounts[config_idx] * coefficients, len(counts))
        shortfalls = has_demand - (2 * coverage - prev_coverage)
        prev_coverage = coverage
        prices = np.minimum(prices * np.exp((_PRICE_STEP * shortfalls).clip(-1, 1)), 2)
        mean_amounts += amounts / _STEPS_PER_KNAPSACK
        mean_prices += prices / _STEPS_PER_KNAPSACK
    return Counter(dict(zip(usage, mean_amounts.tolist()))), mean_prices


def _complete_cover(
    usage: Counter[Configuration], counts: np.ndarray
) -> Counter[Configuration]:
    """Return a copy of ``usage`` with single-length configurations added to cover unmet demand."""
    remaining, cover = counts.tolist(), usage.copy()
    for config, amount in usage.items():
        for length, copies in config:
            remaining[length] -= amount * copies
    for length, num_items in enumerate(remaining):
        if num_items > 0:
            copies = (len(counts) - 1) // length
            cover[((length, copies),)] += num_items / copies
    return cover


def _iter_best_configurations(
    prices: np.ndarray, values: np.ndarray, choices: list[int], floor: float
) -> Iterator[Configuration]:
    """Yield each length's best configuration, longest first, if its value is at least ``floor``."""
    capacity = len(prices) - 1
    for length in np.flatnonzero((prices > 0) & (prices + values[::-1] >= floor))[
        ::-1
    ].tolist():
        length_counts = Counter([length])
        free_space = capacity - length
        while choices[free_space]:
            length_counts[choices[free_space]] += 1
            free_space -= choices[free_space]
        yield _make_configuration(length_counts)


def solve_unbounded_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the optimal value for each capacity and a chosen item length for backtracking.

    The chosen length is 0 where no item with a positive price fits.
    """
    values = np.zeros(len(prices))
    choices = [0] * len(prices)
    item_values = np.where(prices > 0, prices, -np.inf)
    item_values[0] = 0
    for capacity in range(1, len(prices)):
        totals = item_values[: capacity + 1] + values[capacity::-1]
        choices[capacity] = int(totals.argmax())
        values[capacity] = totals[choices[capacity]]
    return values, choices


def _round_solution(
    usage: Counter[Configuration], counts: np.ndarray
) -> Counter[Configuration]:
    """Round usage to the nearest integers and pack the remaining items by best fit."""
    return add_by_best_fit(*_allocate_integer_uses(usage, counts, round))


def _allocate_integer_uses(
    usage: Counter[Configuration], counts: np.ndarray, round_fn: Callable[[float], int]
) -> tuple[Counter[Configuration], list[int]]:
    """Return integer usage, capped by the available items, and the remaining count per length."""
    remaining, plan = counts.tolist(), Counter()
    for config, amount in usage.most_common():
        available = min(remaining[length] // copies for length, copies in config)
        plan[config] = min(round_fn(amount), available)
        for length, copies in config:
            remaining[length] -= plan[config] * copies
    return +plan, remaining


def add_by_best_fit(
    plan: Counter[Configuration], counts: list[int]
) -> Counter[Configuration]:
    """Pack additional items by best-fit decreasing, opening new sequences as needed.

    Sequences with the same configuration are processed as a group.
    """
    capacity = len(counts) - 1
    groups = sorted(
        (capacity - _count_tokens(config), config, n) for config, n in plan.items()
    )
    for length in range(capacity, 0, -1):
        num_items = counts[length]
        while num_items:
            idx = bisect_left(groups, (length,))
            new_group = capacity, (), num_items
            free_space, config, num_sequences = (
                groups.pop(idx) if idx < len(groups) else new_group
            )
            copies = min(free_space // length, num_items)
            num_filled = min(num_sequences, num_items // copies)
            extended_config = _make_configuration(
                Counter(dict(config)) + Counter({length: copies})
            )
            insort(groups, (free_space - copies * length, extended_config, num_filled))
            if config and num_filled < num_sequences:
                insort(groups, (free_space, config, num_sequences - num_filled))
            num_items -= num_filled * copies
    packed: Counter[Configuration] = Counter()
    for _, config, num_sequences in groups:
        packed[config] += num_sequences
    return packed


def _make_configuration(length_counts: Counter[int]) -> Configuration:
    return tuple(sorted(length_counts.items(), reverse=True))


def _max_uses(config: Configuration, counts: list[float]) -> float:
    return min(counts[length] / copies for length, copies in config)


def _count_tokens(config: Configuration) -> int:
    return sum(length * copies for length, copies in config)
