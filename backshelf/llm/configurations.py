"""Bin packing on a length histogram, using the configuration linear program (LP).

A *configuration* is a multiset of chunk lengths that fits in one sequence. The LP chooses how often to use each one
to cover all chunks with the fewest sequences. Its size depends only on the capacity, not on the corpus.
Histograms are indexed by length, from 0 to the capacity.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

Configuration = tuple[int, ...]

# Exponential price decay over a length's full demand, and the maximum fraction of that demand covered per step.
PRICE_DECAY = 0.02
STEP_FRACTION = 0.5
# A knapsack table is reused for all configurations within this fraction of its optimal value.
PRICING_SLACK = 0.01
# Initial per-token price premium for long chunks, so they are packed while short ones remain to fill the gaps.
LONG_CHUNK_PREMIUM = 0.05
MAX_PASSES = 8
TOLERANCE = 1e-4


def plan_packing(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, such that every chunk is packed exactly once."""
    return round_solution(solve_relaxation(histogram), histogram)


def solve_relaxation(histogram: np.ndarray) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation using multiplicative weights.

    Each length has a price. A pass repeatedly selects the highest-value configurations and decays the prices of the
    lengths they cover. Between passes, each length's initial price is scaled up according to the wasted capacity of
    the configurations containing it. Stops early once a solution is within ``TOLERANCE`` of a lower bound.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(len(histogram))
    lower_bound = max(
        histogram @ lengths / capacity, histogram[capacity // 2 + 1 :].sum()
    )
    prices = lengths * np.exp(LONG_CHUNK_PREMIUM * lengths / capacity)
    solutions = []
    for _ in range(MAX_PASSES):
        solutions.append(_solve_fractional_cover(histogram, prices))
        if sum(solutions[-1].values()) <= lower_bound * (1 + TOLERANCE) + 0.5:
            break
        for configuration, amount in solutions[-1].items():
            for length in configuration:
                prices[length] *= (capacity / sum(configuration)) ** (
                    amount / histogram[length] / 2
                )
    return min(solutions, key=lambda solution: sum(solution.values()))


def round_solution(
    solution: dict[Configuration, float], histogram: np.ndarray
) -> Counter[Configuration]:
    """Round the fractional solution down and pack the remaining chunks using best-fit decreasing."""
    plan = +Counter(
        {configuration: int(amount) for configuration, amount in solution.items()}
    )
    remaining = histogram.copy()
    for configuration, n_sequences in plan.items():
        np.subtract.at(remaining, list(configuration), n_sequences)
    return pack_best_fit(remaining, plan)


def pack_best_fit(
    histogram: np.ndarray, initial_plan: Counter[Configuration]
) -> Counter[Configuration]:
    """Add chunks to ``initial_plan`` using best-fit decreasing, opening a new sequence when none has enough space."""
    capacity = len(histogram) - 1
    by_free_space: list[Counter[Configuration]] = [
        Counter() for _ in range(capacity + 1)
    ]
    for configuration, n_sequences in initial_plan.items():
        by_free_space[capacity - sum(configuration)][configuration] = n_sequences
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_chunks = int(histogram[length])
        while n_chunks:
            space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            configuration, n_open = (
                by_free_space[space].popitem() if space < capacity else ((), n_chunks)
            )
            copies = min(space // length, n_chunks)
            n_filled = min(n_open, n_chunks // copies)
            new_configuration = tuple(
                sorted(configuration + (length,) * copies, reverse=True)
            )
            by_free_space[space - copies * length][new_configuration] += n_filled
            if configuration and n_open > n_filled:
                by_free_space[space][configuration] = n_open - n_filled
            n_chunks -= n_filled * copies
    return Counter(
        {
            configuration: n
            for sequences in by_free_space
            for configuration, n in sequences.items()
        }
    )


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack problem, returning the optimal value and one chosen length for each capacity.

    A length with a price of zero represents unused space.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    choice = [0] * (capacity + 1)
    reversed_prices = prices[:0:-1].copy()
    for space in range(1, capacity + 1):
        values = best_values[:space] + reversed_prices[capacity - space :]
        remaining_space = int(values.argmax())
        best_values[space], choice[space] = (
            values[remaining_space],
            space - remaining_space,
        )
    return best_values, choice


def _solve_fractional_cover(
    histogram: np.ndarray, initial_prices: np.ndarray
) -> dict[Configuration, float]:
    capacity = len(histogram) - 1
    uncovered = histogram.astype(float)
    prices = initial_prices * (histogram > 0)
    solution: dict[Configuration, float] = defaultdict(float)
    while uncovered.any():
        best_values, choice = solve_knapsack(prices)
        was_priced = prices > 0
        min_value = (1 - PRICING_SLACK) * best_values[capacity]
        # A single knapsack table gives the best configuration containing each anchor length.
        for anchor in np.flatnonzero(
            was_priced & (prices + best_values[::-1] >= min_value)
        )[::-1].tolist():
            chunks, space = [anchor], capacity - anchor
            while best_values[space] > 0:
                chunks += [choice[space]] * int(was_priced[choice[space]])
                space -= choice[space]
            if not prices[chunks].all() or prices[chunks].sum() < min_value:
                continue
            lengths, copies = np.unique(chunks, return_counts=True)
            amount = (
                np.minimum(uncovered[lengths], STEP_FRACTION * histogram[lengths])
                / copies
            ).min()
            solution[tuple(sorted(chunks, reverse=True))] += amount
            remaining = uncovered[lengths] - amount * copies
            uncovered[lengths] = np.where(
                remaining > 1e-12 * histogram[lengths], remaining, 0
            )
            prices[lengths] *= np.exp(
                -PRICE_DECAY * amount * copies / histogram[lengths]
            ) * (uncovered[lengths] > 0)
    return solution
