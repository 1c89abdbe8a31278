"""Texts of Arrow batches as byte arrays: words and slices are found with numpy, not row by row."""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space, the separators of words: space, tab, line feed, vertical tab, form feed,
#: carriage return.
SEPARATORS = b" \t\n\v\f\r"

_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True


class Texts:
    """The UTF-8 bytes of consecutive texts and where each text starts and ends in them.

    A null text counts as empty.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        first, last = (int(bounds[0]), int(bounds[-1])) if len(bounds) else (0, 0)
        self.buffer = data.slice(first, last - first) if data is not None else pa.py_buffer(b"")
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.bounds = bounds - first if len(bounds) else np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z, and no other letter, in lower case."""
        text = copy(self)
        text.data = np.where((self.data >= 65) & (self.data <= 90), self.data | 32, self.data)
        text.buffer = pa.py_buffer(text.data)
        return text

    def words(self, is_separator: np.ndarray = _IS_SEPARATOR) -> Words:
        """Words between separators, given as a flag per byte value; no word spans two texts."""
        separator = is_separator[self.data]
        opens = np.concatenate(([True], separator))[:-1]
        closes = np.concatenate((separator, [True]))[1:]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(separator))]
        opens[inner] = True
        closes[inner - 1] = True
        starts = np.flatnonzero(opens & ~separator)
        ends = np.flatnonzero(closes & ~separator) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


class Words:
    """Word slices of texts: ``starts`` and ``ends`` in the bytes, ``bounds`` of each text's words."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray):
        self.texts, self.starts, self.ends, self.bounds = texts, starts, ends, bounds

    def __len__(self) -> int:
        return len(self.starts)

    def distinct(self) -> tuple[np.ndarray, list[bytes]]:
        """Each word's number in a list of distinct slices (which may also hold separators)."""
        if not len(self):
            return np.zeros(0, np.int64), []
        edges = np.empty(2 * len(self), np.int64)
        edges[0::2], edges[1::2] = self.starts, self.ends
        return distinct_slices(self.texts.buffer, edges, step=2)


def distinct_slices(buffer: pa.Buffer, edges: np.ndarray,
                    step: int = 1) -> tuple[np.ndarray, list[bytes]]:
    """Codes of every ``step``-th slice between consecutive edges, and the distinct slices."""
    slices = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(np.ascontiguousarray(edges)), buffer])
    encoded = slices.dictionary_encode()
    return encoded.indices.to_numpy()[::step].astype(np.int64), encoded.dictionary.to_pylist()


def blocks(batch: pa.RecordBatch, column: str,
           max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with at most ``max_bytes`` of text, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
