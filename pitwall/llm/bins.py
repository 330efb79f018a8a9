"""Bin packing on a histogram of lengths: the configuration linear program, approximately.

A configuration is a multiset of lengths that fits into one bin. The linear program asks
how often to use each so that every length is covered with the fewest bins. It is solved by
multiplicative weights: each length has a price, a knapsack dynamic program finds the
configurations worth most, they are used for a share of what is left, and the prices of
lengths that lag behind rise. Use is rounded to whole bins; the pieces left over are packed
best-fit, longest first. The work depends on the number of distinct lengths, never on the
number of pieces.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Plan = list[tuple[list[int], int]]             # lengths in a bin, longest first; number of such bins


def _knapsack(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """For every space up to ``capacity``: the highest total price, and a piece that begins it.

    A piece of 0 means that the best filling leaves the last unit free.
    """
    best, piece = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=int)
    for space in range(1, capacity + 1):
        worth = best[space - 1::-1] + prices[1:space + 1]
        length = int(worth.argmax()) + 1
        if worth[length - 1] > best[space - 1]:
            best[space], piece[space] = worth[length - 1], length
        else:
            best[space] = best[space - 1]
    return best, piece.tolist()


def _best_fit(left: np.ndarray, capacity: int) -> Plan:
    """Best-fit decreasing, for whole groups of equal bins at a time."""
    room: dict[int, list[tuple[list[int], int]]] = {}         # free space -> bins
    plan: Plan = []

    def keep(bin_: list[int], times: int, free: int) -> None:
        room.setdefault(free, []).append((bin_, times))

    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            free = min((f for f, bins in room.items() if bins and f >= length), default=None)
            if free is None:
                each = capacity // length
                if count >= each:
                    keep([length] * each, count // each, capacity - each * length)
                    count %= each
                else:
                    keep([length] * count, 1, capacity - count * length)
                    count = 0
                continue
            bin_, times = room[free].pop()
            each = min(free // length, count)
            used = min(times, count // each)
            if used < times:
                keep(bin_, times - used, free)
            keep(bin_ + [length] * each, used, free - each * length)
            count -= used * each
    for bins in room.values():
        plan += bins
    return plan


def plan_bins(counts: np.ndarray, capacity: int, rounds: int = 600, rate: float = 0.03,
              share: float = 0.3, slack: float = 0.01, spread: float = 0.002) -> Plan:
    """Bins of ``capacity`` that hold exactly ``counts[length]`` pieces of each length.

    Each round raises the prices of lengths that lag behind by ``rate``, and uses the
    configurations worth within ``slack`` of the best, each for up to ``share`` of the
    pieces left. ``spread`` varies equal prices, so that they lead to different fillings.
    Every 50 rounds the solution so far is rounded; the one with the fewest bins is returned.
    """
    vary = np.random.default_rng(0)
    left = counts.astype(np.int64).copy()
    total, sizes, weights = np.maximum(counts, 1), np.arange(capacity + 1), np.ones(capacity + 1)
    plan: Plan = []
    fewest, chosen = np.inf, plan
    for turn in range(1, rounds + 1):
        open_ = np.flatnonzero(left)
        if not len(open_):
            break
        waiting = left / total
        weights *= np.exp(rate * (waiting - waiting[open_].mean()))
        prices = np.where(left > 0, sizes * weights * (1 + spread * vary.random(capacity + 1)), 0.0)
        best, piece = _knapsack(prices, capacity)
        worth = prices[open_] + best[capacity - open_]
        offered = np.minimum(np.maximum((left * share).astype(np.int64), 1), left)
        for i in np.argsort(-worth, kind="stable"):
            if worth[i] < (1 - slack) * worth.max():
                break
            first = int(open_[i])
            lengths, space = Counter([first]), capacity - first
            while space:
                if piece[space]:
                    lengths[piece[space]] += 1
                space -= piece[space] or 1
            times = min(int(offered[length]) // n for length, n in lengths.items())
            if times:
                for length, n in lengths.items():
                    left[length] -= n * times
                    offered[length] -= n * times
                plan.append((sorted(lengths.elements(), reverse=True), times))
        if turn % 50 == 0 or not left.any():
            rounded = plan + _best_fit(left, capacity)
            if (bins := sum(times for _, times in rounded)) < fewest:
                fewest, chosen = bins, rounded
    return chosen
