"""A bidirectional gated recurrent network over bytes, in numpy.

It reads a word's bytes from both ends and labels every byte with the probability of each class.
Words of equal length are read together. Training is by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

STATES = 24
_ROUNDS = 10
_LEAST_STEPS = 800  # a small sample is read more often
_BATCH = 256
_STEP = 0.015
_TABLE, _STATE, _OUT, _BIAS = "table", "state", "out", "bias"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class _Reader:
    """One direction: reads rows of bytes from left to right."""

    def __init__(self, table: np.ndarray, state: np.ndarray):
        self.table, self.state = table, state  # byte -> gate inputs; state -> gate inputs

    def read(self, words: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each byte; with ``keep`` also what the way back needs."""
        size = len(self.state)
        h = np.zeros((len(words), size), np.float32)
        states = np.empty((words.shape[1], len(words), size), np.float32)
        steps = []
        for t in range(words.shape[1]):
            given, recalled = self.table[words[:, t]], h @ self.state
            gates = _sigmoid(given[:, :2 * size] + recalled[:, :2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size:] + reset * recalled[:, 2 * size:])
            if keep:
                steps.append((h, update, reset, new, recalled[:, 2 * size:]))
            h = h + update * (new - h)
            states[t] = h
        return states, steps

    def learn(self, words: np.ndarray, steps: list,
              slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of both weights from the slopes of the states, going back through time."""
        table, state = np.zeros_like(self.table), np.zeros_like(self.state)
        dh = np.zeros_like(slopes[0])
        for t in range(words.shape[1] - 1, -1, -1):
            h, update, reset, new, recalled = steps[t]
            dh = dh + slopes[t]
            dnew = dh * update * (1 - new * new)
            dupdate = dh * (new - h) * update * (1 - update)
            dreset = dnew * recalled * reset * (1 - reset)
            np.add.at(table, words[:, t], np.concatenate((dupdate, dreset, dnew), axis=1))
            back = np.concatenate((dupdate, dreset, dnew * reset), axis=1)
            state += h.T @ back
            dh = dh * (1 - update) + back @ self.state.T
        return table, state


class ByteLabeller:
    """Labels every byte of a word with class probabilities."""

    def __init__(self, classes: Sequence[str], states: int = STATES, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.classes = list(classes)

        def start(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.3 / np.sqrt(states / 8)).astype(np.float32)

        self.weights = {(_TABLE, 0): start(256, 3 * states), (_TABLE, 1): start(256, 3 * states),
                        (_STATE, 0): start(states, 3 * states),
                        (_STATE, 1): start(states, 3 * states),
                        (_OUT, 0): start(2 * states, len(self.classes)),
                        (_BIAS, 0): np.zeros(len(self.classes), np.float32)}

    def _readers(self) -> tuple[_Reader, _Reader]:
        return tuple(_Reader(self.weights[_TABLE, i], self.weights[_STATE, i]) for i in (0, 1))

    def label(self, words: np.ndarray) -> np.ndarray:
        """Probabilities [position, word, class] for words of equal length, one row each."""
        ahead, behind = self._readers()
        both = np.concatenate((ahead.read(words)[0], behind.read(words[:, ::-1])[0][::-1]), axis=2)
        return self._probabilities(both)

    def _probabilities(self, both: np.ndarray) -> np.ndarray:
        scores = both @ self.weights[_OUT, 0] + self.weights[_BIAS, 0]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def _slopes(self, words: np.ndarray, classes: np.ndarray, weight: np.ndarray) -> dict:
        ahead, behind = self._readers()
        states0, steps0 = ahead.read(words, keep=True)
        states1, steps1 = behind.read(words[:, ::-1], keep=True)
        both = np.concatenate((states0, states1[::-1]), axis=2)
        miss = self._probabilities(both)
        miss[:, np.arange(len(words)), classes] -= 1
        miss *= (weight / weight.sum() / words.shape[1])[None, :, None]
        slopes = miss @ self.weights[_OUT, 0].T
        half = slopes.shape[2] // 2
        table0, state0 = ahead.learn(words, steps0, slopes[:, :, :half])
        table1, state1 = behind.learn(words[:, ::-1], steps1, slopes[::-1, :, half:])
        return {(_TABLE, 0): table0, (_TABLE, 1): table1, (_STATE, 0): state0, (_STATE, 1): state1,
                (_OUT, 0): np.tensordot(both, miss, ((0, 1), (0, 1))),
                (_BIAS, 0): miss.sum(axis=(0, 1))}

    def train(self, words: Sequence[bytes], classes: Sequence[int], weights: Sequence[float],
              seed: int = 0) -> None:
        """Fits the labels of all bytes of each word to the word's class (Adam steps)."""
        rng = np.random.default_rng(seed)
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        classes, weights = np.asarray(classes), np.asarray(weights, np.float32)
        groups = [(np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(len(at), -1),
                   classes[at], weights[at]) for at in by_length.values()]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        n = 0
        steps = sum(-(-len(g[0]) // _BATCH) for g in groups)
        rounds = max(_ROUNDS, -(-_LEAST_STEPS // steps))
        for round_ in range(rounds):
            batches = [(g, at) for g in groups for at in np.array_split(
                rng.permutation(len(g[0])), -(-len(g[0]) // _BATCH))]
            for i in rng.permutation(len(batches)):
                (rows, of, weight), at = batches[i]
                n += 1
                step = _STEP * (1 - round_ / rounds) * min(1, len(at) / 32)
                for k, slope in self._slopes(rows[at], of[at], weight[at]).items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope * slope - square[k])
                    self.weights[k] = self.weights[k] - step * (mean[k] / (1 - 0.9 ** n)) / (
                        np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-6)
