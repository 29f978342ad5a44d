"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

Item sizes are integers from 1 to the bin capacity. Demand and patterns are arrays of counts by
size, with size ``s`` at index ``s - 1``. Running time depends only on the capacity, not on the
number of items.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 50


def plan_patterns(demand: np.ndarray, gap: float = 1e-3) -> dict[tuple[int, ...], int]:
    """Return the bin count for each pattern (a tuple of sizes) that meets the demand exactly.

    The LP solution is rounded down. The residual demand, less than one bin per size, is packed
    using best-fit decreasing.
    """
    plan: Counter[tuple[int, ...]] = Counter()
    residual = demand.astype(np.int64)
    sizes = np.arange(1, len(demand) + 1)
    for pattern, bin_count in zip(*solve_lp_relaxation(demand, gap)):
        used = pattern > 0
        num_bins = min(
            int(bin_count + _TOLERANCE), int((residual[used] // pattern[used]).min())
        )
        if num_bins > 0:
            plan[tuple(np.repeat(sizes, pattern)[::-1].tolist())] += num_bins
            residual -= num_bins * pattern
    plan.update(_best_fit(np.repeat(sizes, residual)[::-1].tolist(), len(demand)))
    return dict(plan)


def solve_lp_relaxation(
    demand: np.ndarray, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts totaling at most ``1 + gap`` times the optimum.

    The revised simplex method keeps one basis pattern per demanded size. Each iteration computes
    the dual prices and pivots in the highest-value pattern. Every intermediate solution is
    feasible, so hitting the iteration limit, which guards against cycling, only adds padding.
    """
    capacity = len(demand)
    size_indices = np.flatnonzero(demand)
    sizes = size_indices + 1
    rhs = demand[size_indices].astype(np.float64)
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inv @ rhs
    lower_bound = rhs @ sizes / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = basis_inv.sum(axis=0)
        pattern = best_pattern(sizes, prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (prices @ pattern))
        if bin_counts.sum() <= lower_bound * (1 + gap + _TOLERANCE):
            break
        direction = basis_inv @ pattern
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        basis_inv[leaving], basis[leaving] = pivot_row, pattern
        bin_counts = np.maximum(basis_inv @ rhs, 0)
    patterns = np.zeros((len(sizes), capacity), np.int64)
    patterns[:, size_indices] = basis
    return patterns, bin_counts


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack and return item counts per size. ``sizes`` must be ascending."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= best_value[size] + _TOLERANCE:
            continue
        # Binary decomposition: groups of 1, 2, 4, ... items can form any item count.
        while size <= capacity:
            candidate_value = best_value[:-size] + price
            improved = candidate_value > best_value[size:] + _TOLERANCE
            np.copyto(best_value[size:], candidate_value, where=improved)
            last_item[size:][improved] = item
            size, price = 2 * size, 2 * price
    counts = np.zeros(len(sizes), np.int64)
    space = capacity
    while last_item[space] >= 0:
        counts[last_item[space]] += 1
        space -= sizes[last_item[space]]
    return counts


def _best_fit(sizes: list[int], capacity: int) -> list[tuple[int, ...]]:
    bins_by_space: list[list[tuple[int, ...]]] = [[] for _ in range(capacity)]
    for size in sizes:
        space = next(
            (space for space in range(size, capacity) if bins_by_space[space]), capacity
        )
        items = bins_by_space[space].pop() if space < capacity else ()
        bins_by_space[space - size].append((*items, size))
    return [items for bins in bins_by_space for items in bins]
