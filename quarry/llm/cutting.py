"""The cutting-stock problem by column generation: which combinations of lengths
fill containers of a fixed capacity, and how often to use each.

Its size is set by the number of distinct lengths and the capacity, never by
the number of rows.
"""

from __future__ import annotations

import numpy as np


def best_pattern(widths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The unbounded knapsack by dynamic programming: the dearest combination that fits."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.argsort(widths, kind="stable")
    widths, prices = widths[order], prices[order]
    for room in range(1, capacity + 1):
        fit = int(np.searchsorted(widths, room, side="right"))
        value[room] = value[room - 1]
        if fit:
            with_one = value[room - widths[:fit]] + prices[:fit]
            best = int(with_one.argmax())
            if with_one[best] > value[room] + 1e-12:
                value[room], choice[room] = with_one[best], best
    counts, room = np.zeros(len(widths)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[order[choice[room]]] += 1
            room -= widths[choice[room]]
    return value[capacity], counts


def fractional_patterns(widths: np.ndarray, demand: np.ndarray, capacity: int,
                        gap: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and their fractional use, within ``gap`` of the fewest containers.

    Revised simplex: the duals of the current patterns price the lengths, the
    knapsack finds the pattern worth most, and it replaces the pattern that it
    drives to zero. The worth of the best pattern bounds the distance to the optimum.
    """
    patterns = np.diag(np.floor(capacity / widths))
    inverse = np.diag(1 / np.diag(patterns))
    use = inverse @ demand
    for _ in range(100 * len(widths)):
        worth, entering = best_pattern(widths, inverse.sum(axis=0), capacity)
        if worth <= 1 + gap:
            break
        step = inverse @ entering
        ratios = np.full(len(use), np.inf)
        np.divide(use, step, out=ratios, where=step > 1e-9)
        out = int(ratios.argmin())
        amount = ratios[out]
        use = np.maximum(use - amount * step, 0)
        use[out] = amount
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = entering
    return patterns, use


def cutting_plan(widths: np.ndarray, demand: np.ndarray, capacity: int,
                 gap: float = 3e-3) -> list[tuple[int, np.ndarray]]:
    """(repeats, count of each width) of the patterns that hold the whole demand exactly.

    The fractional uses are rounded down; what is left, a few pieces for each
    pattern at most, is filled largest first.
    """
    patterns, use = fractional_patterns(widths, demand.astype(float), capacity, gap)
    plan, left = [], demand.astype(np.int64).copy()
    for j in np.argsort(-use, kind="stable"):
        counts = patterns[:, j].astype(np.int64)
        held = counts > 0
        repeats = int(min(np.floor(use[j] + 1e-6), (left[held] // counts[held]).min(initial=2**62)))
        if repeats > 0 and held.any():
            plan.append((repeats, counts))
            left -= repeats * counts
    order = np.argsort(-widths, kind="stable")
    while left.any():
        counts, room = np.zeros(len(widths), np.int64), capacity
        for i in order:
            counts[i] = min(left[i], room // widths[i])
            room -= counts[i] * widths[i]
        held = counts > 0
        repeats = int((left[held] // counts[held]).min())
        plan.append((repeats, counts))
        left -= repeats * counts
    return plan
