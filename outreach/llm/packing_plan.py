"""Bin packing over a length histogram: how many bins to fill with which lengths.

The configuration linear program has one variable per way to fill a bin. It is solved by
multiplicative weights: a length's price falls as more of its pieces are covered, and a knapsack
dynamic program finds the bin filling worth most at the current prices. Rounding down keeps whole
bins; what is left is packed best-fit, longest first. Work and memory depend on the capacity and
the number of distinct lengths, not on how many pieces there are.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

#: Bin fillings priced by the linear program.
PRICED_FILLINGS = 400
#: How much a length's price falls between none and all of its pieces being covered.
PRICE_DROP = 0.5
#: Prices grow faster than lengths, as long pieces are harder to place late.
LENGTH_POWER = 1.3


@dataclass(frozen=True)
class Filling:
    """``bins`` bins, each with the same pieces: length -> how many."""

    pieces: Mapping[int, int]
    bins: int


def best_filling(lengths: np.ndarray, worth: np.ndarray, capacity: int) -> dict[int, int]:
    """The pieces worth most that fit in ``capacity`` together (unbounded knapsack).

    ``lengths`` ascends.
    """
    value = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        total = value[room - lengths[:fits[room]]] + worth[:fits[room]]
        best = int(total.argmax())
        value[room], chosen[room] = total[best], best
    pieces: dict[int, int] = {}
    room = capacity
    while room > 0 and chosen[room] >= 0:
        length = int(lengths[chosen[room]])
        pieces[length] = pieces.get(length, 0) + 1
        room -= length
    return pieces


def _solve(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], float]]:
    """Fillings and how often to use each, fractional; no length is covered more than once."""
    lengths = np.array(sorted(counts))
    need = np.array([counts[n] for n in lengths.tolist()], float)
    left = need.copy()
    step = (lengths @ need) / capacity / PRICED_FILLINGS * 2
    solution = []
    for _ in range(PRICED_FILLINGS):
        open_ = np.flatnonzero(left >= 1)
        if not len(open_):
            break
        price = ((lengths[open_] / capacity) ** LENGTH_POWER
                 * np.exp(PRICE_DROP * left[open_] / need[open_]))
        filling = best_filling(lengths[open_], price, capacity)
        at = np.searchsorted(lengths, list(filling))
        each = np.array(list(filling.values()), float)
        used = min(max(step, 1.0), float((left[at] / each).min()))
        if used < 1:  # too few pieces of a length for one whole bin: leave them to best fit
            left[at[left[at] < each]] = 0
            continue
        left[at] -= each * used
        solution.append((filling, used))
    return solution


def _best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Packs the pieces longest first, each into the fullest open bin that takes it."""
    open_bins: dict[int, list[tuple[dict[int, int], int]]] = {}

    def put(pieces: dict[int, int], bins: int) -> None:
        if bins:
            room = capacity - sum(n * k for n, k in pieces.items())
            open_bins.setdefault(room, []).append((pieces, bins))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            room = min((r for r, b in open_bins.items() if r >= length and b), default=None)
            if room is None:
                each = capacity // length
                put({length: each}, n // each)
                put({length: n % each}, 1 if n % each else 0)
                break
            pieces, bins = open_bins[room].pop()
            each = min(room // length, n)
            used = min(bins, n // each)
            put(pieces, bins - used)
            put(pieces | {length: pieces.get(length, 0) + each}, used)
            n -= used * each
    return [Filling(pieces, bins) for some in open_bins.values() for pieces, bins in some]


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Filling]:
    """Fillings that hold exactly ``counts`` pieces of each length (1 to ``capacity``)."""
    left = {int(length): int(n) for length, n in counts.items() if n}
    plan = [Filling({capacity: 1}, left.pop(capacity))] if left.get(capacity) else []
    for pieces, used in _solve(left, capacity) if left else []:
        bins = min(int(used), *(left[length] // each for length, each in pieces.items()))
        if bins > 0:
            plan.append(Filling(pieces, bins))
            for length, each in pieces.items():
                left[length] -= bins * each
    return plan + _best_fit({length: n for length, n in left.items() if n}, capacity)
