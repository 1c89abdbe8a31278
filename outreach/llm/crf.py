"""Linear-chain conditional random field with two labels, in numpy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

_ROUNDS = 250
_STEP = 0.4
_PENALTY = 0.0001


@dataclass(frozen=True)
class ChainModel:
    """Scores label 1 over label 0: per feature of an item, and per pair of neighbouring labels."""

    weights: Mapping[str, float]
    follows: np.ndarray  # [label before, label]
    opens: float  # label 1 for the first item

    def decode(self, scores: Sequence[float]) -> list[int]:
        """The most likely labels of a chain, by Viterbi. ``scores``: summed feature weights."""
        (zero, one), (back, stay) = self.follows.tolist()
        best0, best1, came = 0.0, self.opens, []
        for i, score in enumerate(scores):
            if i:
                from0, from1 = best0 + one > best1 + stay, best0 + zero >= best1 + back
                came.append((0 if from1 else 1, 0 if from0 else 1))
                best0, best1 = (max(best0 + zero, best1 + back), max(best0 + one, best1 + stay))
            best1 += score
        labels = [int(best1 > best0)] if len(scores) else []
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train_chain(chains: Sequence[Sequence[tuple[Sequence[str], int]]]) -> ChainModel:
    """Fits a model to labelled chains of (features, label) by gradient ascent on likelihood.

    All chains advance together: forward and backward sums run over positions, not over chains.
    """
    names = sorted({f for chain in chains for features, _ in chain for f in features})
    number = {f: i for i, f in enumerate(names)}
    longest, n = max(map(len, chains)), len(chains)
    x = np.zeros((n, longest, len(names)))
    y = np.zeros((n, longest), int)
    real = np.zeros((n, longest), bool)
    for i, chain in enumerate(chains):
        for j, (features, label) in enumerate(chain):
            x[i, j, [number[f] for f in features]] = 1
            y[i, j], real[i, j] = label, True
    items = real.sum()
    w, follows, opens = np.zeros(len(names)), np.zeros((2, 2)), 0.0
    seen = [np.full(len(names), 1e-6), np.full((2, 2), 1e-6), 1e-6]
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
    for _ in range(_ROUNDS):
        item = np.stack((np.zeros((n, longest)), x @ w), axis=2)
        item[:, 0, 1] += opens
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = item[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + follows, axis=1) + item[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(follows + (item[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)
        likely = np.exp(ahead + behind - whole[:, None, None])[:, :, 1] * real
        pair = np.exp(ahead[:, :-1, :, None] + follows + (item + behind)[:, 1:, None]
                      - whole[:, None, None, None]) * real[:, 1:, None, None]
        gradients = [np.tensordot(y * real - likely, x, 2) / items - _PENALTY * w,
                     (pairs - pair.sum(axis=(0, 1))) / items - _PENALTY * follows,
                     (y[:, 0] - likely[:, 0]).sum() / items - _PENALTY * opens]
        seen = [s + g * g for s, g in zip(seen, gradients)]
        steps = [_STEP * g / np.sqrt(s) for s, g in zip(seen, gradients)]
        w, follows, opens = w + steps[0], follows + steps[1], opens + steps[2]
    return ChainModel(dict(zip(names, w.tolist())), follows, float(opens))
