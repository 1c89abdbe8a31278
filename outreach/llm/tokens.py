"""Token ids of whole texts, encoding each distinct word once.

The tokenizer splits a text at white space before it merges characters, so a text's ids are the
ids of its space-led words in a row. Each task keeps the ids of the words it has met and encodes
only new ones; texts are then assembled with numpy.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from outreach.llm.batches import Texts, blocks, distinct_slices

#: Words whose ids a task remembers before it drops rare ones; bounds its memory, not the result.
REMEMBERED_WORDS = 600_000
#: Words encoded in one call; few lists of ids are alive at a time.
WORDS_AT_ONCE = 10_000

#: First bytes of characters before which a space is no safe cut: ASCII white space and controls,
#: and the lead bytes of every other white space character.
_UNSAFE = np.zeros(256, bool)
_UNSAFE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0xC2, 0xE1, 0xE2, 0xE3]] = True

#: Tokenizers part letters from ASCII marks, so a text can be cut between them. The last bytes of
#: Latin-1 letters after 0xC3 are 0x80 to 0xBF without the signs for times and divided by.
_LETTER, _LATIN, _VISIBLE = np.zeros((3, 256), bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LATIN[0x80:0xC0] = True
_LATIN[[0x97, 0xB7]] = False
_VISIBLE[33:127] = True
_MARK = _VISIBLE & ~_LETTER
_MARK[48:58] = False


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder(ABC):
    """Encodes batches of texts word by word, each distinct word once."""

    def __init__(self, special: list[str] = ()):
        """``special`` strings are one slice each wherever they stand in a text."""
        self._special = [s.encode() for s in sorted(special, key=len, reverse=True)]
        self._forget()

    @abstractmethod
    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""

    @abstractmethod
    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Places in a text's bytes where it can be cut without changing its ids."""

    def _special_slices(self, text: Texts) -> Iterator[tuple[int, int]]:
        """Where special strings start and end; none spans two texts."""
        data = text.buffer.to_pybytes() if self._special else b""
        if any(s in data for s in self._special):
            pattern = re.compile(b"|".join(map(re.escape, self._special)))
            for start, end in zip(text.bounds.tolist(), text.bounds[1:].tolist()):
                yield from (m.span() for m in pattern.finditer(data, start, end))

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(1, np.int64)
        self._met_again = np.zeros(0, bool)

    def _forget_rare(self) -> None:
        """Keeps the words met again since the last time, unless they are most of all."""
        kept = np.flatnonzero(self._met_again)
        if len(kept) > REMEMBERED_WORDS // 2:
            return self._forget()
        words = [w for w, again in zip(self._known, self._met_again.tolist()) if again]
        sizes = np.diff(self._starts)
        self._ids = self._ids[np.repeat(self._met_again, sizes)]
        self._starts = np.concatenate(([0], np.cumsum(sizes[kept])))
        self._known = dict(zip(words, range(len(words))))
        self._met_again = np.zeros(len(words), bool)

    def _learn(self, words: list[bytes]) -> None:
        all_ids, all_sizes = [self._ids], []
        for at in range(0, len(words), WORDS_AT_ONCE):
            ids = self.encode_words([w.decode() for w in words[at:at + WORDS_AT_ONCE]])
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            all_ids.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())))
            all_sizes.append(sizes)
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self._starts = np.append(self._starts,
                                 self._starts[-1] + np.cumsum(np.concatenate(all_sizes)))
        self._ids = np.concatenate(all_ids)
        self._met_again = np.append(self._met_again, np.zeros(len(words), bool))

    def encode(self, texts: pa.Array, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text's ids in them.

        ``end_id`` is appended to each text. Null counts as empty.
        """
        text = Texts(texts)
        if len(text.data):
            is_cut = np.zeros(len(text.data) + 1, bool)
            is_cut[self.cuts(text.data)] = True
            for start, end in self._special_slices(text):
                is_cut[start + 1:end] = False
                is_cut[[start, end]] = True
            is_cut[text.bounds] = True
            edges = np.flatnonzero(is_cut)
            codes, words = distinct_slices(text.buffer, edges)
            if len(self._known) > REMEMBERED_WORDS:
                self._forget_rare()
            known = len(self._known)
            new = [w for w in words if w not in self._known]
            if new:
                self._learn(new)
            numbers = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
            self._met_again[numbers[numbers < known]] = True
            numbers = numbers[codes]
            sizes = self._starts[numbers + 1] - self._starts[numbers]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            at = np.repeat(self._starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])
            ids, bounds = self._ids[at], ends[np.searchsorted(edges, text.bounds)]
        else:
            ids, bounds = np.zeros(0, np.uint32), np.zeros(len(text) + 1, np.int64)
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
        return ids, bounds


class TokenEncoder(WordEncoder):
    """Encodes with one tokenizer of the tokenizers library.

    Ids are those of ``encode(text, add_special_tokens=False)``: a special string that stands in a
    text, such as ``<|endoftext|>``, becomes its own id.
    """

    def __init__(self, definition: str):
        super().__init__([t["content"] for t in json.loads(definition)["added_tokens"]])
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        before_space = (data[:-1] == 32) & ~_UNSAFE[data[1:]]
        marks = np.flatnonzero(_MARK[data[1:]]) + 1
        before, lead = data[marks - 1], data[np.maximum(marks - 2, 0)]
        marks = marks[_LETTER[before] | (_LATIN[before] & (lead == 0xC3))]
        # A lone line break is a token of its own or dropped; in a longer run the last one differs.
        lines = np.flatnonzero(data[1:-1] == 10) + 1
        lines = lines[_VISIBLE[data[lines - 1]] & _LETTER[data[lines + 1]]] + 1
        return np.concatenate((np.flatnonzero(before_space), marks, lines))


_ENCODERS: dict[str, TokenEncoder] = {}


def encoder_of(definition: str) -> TokenEncoder:
    """This process's encoder for a tokenizer definition; it outlives single tasks."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TokenEncoder(definition)
    return _ENCODERS[key]


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Sends a vocabulary file (a few MB, fixed) to the tasks, which need no access to its path."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoded_blocks(tokenizer: Broadcast, end_id: int | None, text_col: str) -> Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]]:
    """A function from a task's batches to runs of their rows with ids and bounds."""
    def run(batches):
        encoder = encoder_of(tokenizer.value)
        for batch in batches:
            for block in blocks(batch, text_col):
                yield (block, *encoder.encode(block.column(text_col), end_id))

    return run


def ids_crc32(ids: np.ndarray) -> int:
    """Checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
