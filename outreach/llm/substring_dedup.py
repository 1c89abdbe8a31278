"""Removes passages that repeat word for word anywhere in a corpus.

A passage repeats when a window of so many consecutive words starts at two places. Counting every
window exactly would move several times the corpus, so a count-min sketch goes first:

1. Each task reduces its windows to anchors (the smallest hash among a window's runs of about half
   its length; equal windows have equal anchors) and counts them in a sparse sketch. Sketches are
   merged by cell range. A cell also counts others' anchors, so counts are over- but never
   underestimated.
2. Windows whose anchor is estimated to occur once are unique. Only the others are grouped by
   their exact words, here by 96 bits of hash; this finds the windows wrongly estimated repeated.
3. Texts are read again and lose every word that a repeated window covers.

The sketch grows with the corpus, to about ten cells per anchor, where 1 % of the unique windows get
through. It stops at ``2**MAX_SKETCH_BITS`` cells, as every task gets it: beyond about 2 GB of text
more windows reach the exact step, which then does more work with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.llm.batches import Texts, blocks
from outreach.llm.row_keys import ROW_KEY, with_row_keys
from outreach.session import materialize

WINDOW_WORDS = 35
MIN_SKETCH_BITS = 20
MAX_SKETCH_BITS = 28
#: Bytes of text per cell: a tenth of the words are anchors, and each gets ten cells.
_CELL_BYTES = 6
_RANGE_BITS = 16  # cells are merged in ranges of 2**16
_ROWS = 2  # hash functions of the sketch
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SEEDS = np.arange(1, _ROWS + 1, dtype=np.uint64) * _BASE


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` word hashes, from one running sum."""
    power = np.full(len(words) + 1, _BASE)
    power[0] = 1
    back = np.full(len(words) + 1, _INVERSE)
    back[0] = 1
    np.multiply.accumulate(power, out=power)
    np.multiply.accumulate(back, out=back)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * power[:-1])))
    return _mixed((total[length:] - total[:-length]) * back[:len(total) - length])


def _slide(values: np.ndarray, length: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every run of ``length`` values, by doubling."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


class Windows:
    """The windows of consecutive texts: which places start one, their anchors and hashes."""

    def __init__(self, texts: pa.Array, window: int):
        self.words = Texts(texts).words()
        self.window = window
        codes, distinct = self.words.distinct()
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in distinct), np.uint64,
                                  len(distinct))[codes]
        bounds = self.words.bounds
        sizes = np.diff(bounds)
        last = np.repeat(bounds[1:], sizes) - window  # the last place where a window fits
        self.starts = np.arange(len(codes)) <= last

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Each place's window anchor, and the anchor runs to count (once per place)."""
        if len(self.hashes) < self.window:
            return np.zeros(len(self.hashes), np.uint64), np.zeros(0, np.uint64)
        run = (self.window + 1) // 2
        runs = _runs(self.hashes, run)
        reach = self.window - run + 1
        least = _slide(runs, reach, np.minimum)
        valid = np.where(self.starts[:len(least)], least, np.uint64(0))
        padded = np.concatenate((np.zeros(reach - 1, np.uint64), valid,
                                 np.zeros(reach - 1, np.uint64)))
        counted = runs[(_slide(padded, reach, np.maximum) == runs) & (runs > 0)]
        anchors = np.zeros(len(self.hashes), np.uint64)
        anchors[:len(least)] = least
        return anchors, counted

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """64 and 32 more bits of hash of each window, for the places where a window fits."""
        if len(self.hashes) < self.window:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        return (_runs(self.hashes, self.window),
                _runs(_mixed(self.hashes + np.uint64(1)), self.window) >> np.uint64(32))


def _cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """Each anchor's cell in every row. Anchors are least values, so they are mixed anew."""
    return [_mixed(anchors + seed) >> np.uint64(64 - bits) for seed in _SEEDS]


def sketch_bits_for(docs: DataFrame) -> int:
    """Bits for a sketch of the texts' size, within the limits."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MAX_SKETCH_BITS, max(MIN_SKETCH_BITS, (size // _CELL_BYTES).bit_length()))


def sketch_windows(docs: DataFrame, window: int, bits: int) -> Broadcast:
    """The cells that count two or more, as one bitmap per hash function.

    The merged bitmaps hold ``2 * 2**bits`` bits, 64 MB at most by default.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.zeros(0, np.uint64)]
        for batch in batches:
            for block in blocks(batch, "text"):
                seen.append(Windows(block.column("text"), window).anchors()[1])
        anchors = np.concatenate(seen)
        for row, cells in enumerate(_cells(anchors, bits)):
            cell, times = np.unique(cells, return_counts=True)
            part = (cell >> np.uint64(_RANGE_BITS)).astype(np.int64)
            low = (cell & np.uint64((1 << _RANGE_BITS) - 1)).astype("<u2")
            first = np.flatnonzero(np.diff(part, prepend=-1))
            once, more = [], []
            for a, b in zip(first, np.append(first[1:], len(part))):
                once.append(low[a:b].tobytes())
                more.append(low[a:b][times[a:b] > 1].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[first] + (row << (bits - _RANGE_BITS))),
                 pa.array(once, pa.binary()), pa.array(more, pa.binary())],
                ["part", "seen", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, seen, again in zip(*(c.to_pylist() for c in batch.columns)):
                cells = sums.setdefault(part, np.zeros(1 << _RANGE_BITS, np.uint8))
                for some in (seen, again):
                    at = np.frombuffer(some, "<u2")
                    cells[at] = np.minimum(cells[at] + 1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()),
             pa.array([np.packbits(c > 1).tobytes() for c in sums.values()], pa.binary())],
            ["part", "bits"])

    merged = (docs.select("text").mapInArrow(count, "part bigint, seen binary, again binary")
              .repartition("part").mapInArrow(merge, "part bigint, bits binary"))
    repeated = np.zeros((_ROWS << bits) // 8, np.uint8)
    size = (1 << _RANGE_BITS) // 8
    for row in merged.toLocalIterator():
        repeated[row["part"] * size:(row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return docs.sparkSession.sparkContext.broadcast(repeated.tobytes())


def _estimated_repeated(windows: Windows, sketch: np.ndarray, bits: int) -> np.ndarray:
    """Places whose window is estimated to occur more than once."""
    places = np.flatnonzero(windows.starts)
    anchors = windows.anchors()[0][places]
    hits = []
    for row, cells in enumerate(_cells(anchors, bits)):
        at = cells + np.uint64(row << bits)
        hit = (sketch[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))
               & np.uint8(1)) > 0
        hits.append(hit)
    return places[reduce(np.logical_and, hits)]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS,
                             sketch_bits: int | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    Every word covered by a window that also starts anywhere else, in the same document too, is
    removed; windows are judged on the input. Words are runs without ASCII white space, compared
    unchanged; kept words are joined by one space. Null and empty texts have no words; texts
    shorter than a window keep all. Ids may be null or repeated: every row is a document of its own.
    ``sketch_bits`` is the logarithm of the sketch's size, by default fit to the texts.
    """
    docs = with_row_keys(docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                                     F.col(text_col).cast("string").alias("text")))
    sketch_bits = sketch_bits or sketch_bits_for(docs)
    sketch = sketch_windows(docs, window, sketch_bits)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = np.frombuffer(sketch.value, np.uint8)
        for batch in batches:
            for block in blocks(batch, "text"):
                windows = Windows(block.column("text"), window)
                places = _estimated_repeated(windows, repeated, sketch_bits)
                key, check = windows.keys()
                of = np.searchsorted(windows.words.bounds, places, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[places].view(np.int64)),
                     pa.array(check[places].astype(np.uint32).view(np.int32)),
                     block.column(ROW_KEY).take(pa.array(of)),
                     pa.array((places - windows.words.bounds[of]).astype(np.int32))],
                    ["key", "check", ROW_KEY, "place"])

    # A group of one is a window wrongly estimated repeated. Groups are only counted, and map-side
    # first, so a passage in any share of the documents is no burden.
    unique = (docs.mapInArrow(candidates, f"key bigint, check int, {ROW_KEY} bigint, place int")
              .groupBy("key", "check")
              .agg(F.count(F.lit(1)).alias("n"), F.min(ROW_KEY).alias(ROW_KEY),
                   F.min("place").alias("place"))
              .where("n = 1").groupBy(ROW_KEY).agg(F.collect_list("place").alias("unique")))
    unique = materialize(unique, "unique-windows")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = np.frombuffer(sketch.value, np.uint8)
        for batch in batches:
            for block in blocks(batch, "text"):
                windows = Windows(block.column("text"), window)
                words = windows.words
                edge = np.zeros(len(words) + 1, np.int64)
                starts = np.zeros(len(words), bool)
                starts[_estimated_repeated(windows, repeated, sketch_bits)] = True
                spared = block.column("unique")
                if len(spared.flatten()):
                    sizes = spared.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                    starts[np.repeat(words.bounds[:-1], sizes) + spared.flatten().to_numpy()] = False
                edge[:-1] += starts
                edge[np.flatnonzero(starts) + window] -= 1
                stays = np.cumsum(edge[:-1]) == 0
                kept, removed = [], []
                data = words.texts.buffer.to_pybytes()
                for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                    at = np.flatnonzero(stays[a:b]) + a
                    kept.append(b" ".join([data[x:y] for x, y in zip(
                        words.starts[at].tolist(), words.ends[at].tolist())]))
                    removed.append(b - a - len(at))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(np.diff(words.bounds)),
                     pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.join(unique, ROW_KEY, "left").mapInArrow(
        keep, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that repeat anywhere, as counts and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
