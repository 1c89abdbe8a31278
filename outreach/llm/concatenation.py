"""Concatenates all documents' tokens into one stream and cuts it into training sequences.

Two prefix sums place every document in the stream. The first runs inside each task while it encodes
its documents; the second runs over the tasks' token totals, one number per task. Windows of a
fixed length then cut the stream. A document that crosses a window's edge gives one piece to each
side, so nothing is moved to build a window. The tokens left after the last full window are cut into
windows whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.llm.tokens import encoded_blocks, share_tokenizer, tokenizer_file
from outreach.session import materialize

SEQUENCE_TOKENS = 2048
_ID_BYTES = 4


class Windows:
    """The windows that cut a stream of ``total`` tokens."""

    def __init__(self, total: int, size: int = SEQUENCE_TOKENS):
        self.size, self.full = size, total // size
        rest = total - self.full * size
        sizes = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        self._tail = self.full * size + np.cumsum([0, *sizes], dtype=np.int64)

    def at(self, place: np.ndarray) -> np.ndarray:
        """The number of the window that holds each place."""
        return np.where(place < self._tail[0], place // self.size,
                        self.full - 1 + np.searchsorted(self._tail, place, side="right"))

    def start(self, number: np.ndarray) -> np.ndarray:
        """Where each window starts; the window after the last one starts at the stream's end."""
        late = np.clip(number - self.full, 0, len(self._tail) - 1)
        return np.where(number < self.full, number * self.size, self._tail[late])

    def cut(self, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cuts runs of at least one token: each piece's run, window, start and end in the stream."""
        first = self.at(start)
        pieces = self.at(start + size - 1) - first + 1
        run = np.repeat(np.arange(len(start)), pieces)
        window = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        return (run, window, np.maximum(self.start(window), start[run]),
                np.minimum(self.start(window + 1), (start + size)[run]))


def encode_stream(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(doc_id, task, before, ids)``: encoded documents and their places, as a written table.

    ``before`` counts the tokens that the same task wrote earlier; ``ids`` are little-endian 32-bit
    integers, ending with ``end_id``. Null and empty texts are one token. Ids of documents may be
    null or repeated. As the table is written, places stay the same when tasks are repeated later.
    """
    encode = encoded_blocks(share_tokenizer(docs.sparkSession, tokenizer_path), end_id, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), 0
        for block, ids, bounds in encode(batches):
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block), [
                None, pa.py_buffer(np.ascontiguousarray(bounds * _ID_BYTES)),
                pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.full(len(block), task, np.int32)),
                 pa.array(before + bounds[:-1]), data.cast(pa.binary())],
                ["doc_id", "task", "before", "ids"])
            before += int(bounds[-1])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return materialize(rows.mapInArrow(
        run, f"doc_id {id_type}, task int, before bigint, ids binary"), "token-stream")


def _task_offsets(stream: DataFrame) -> tuple[np.ndarray, int]:
    """Tokens before each task's first one, and the tokens of all tasks. One row per task."""
    ends = stream.groupBy("task").agg(
        F.max(F.col("before") + F.length("ids") / _ID_BYTES).cast("bigint").alias("n")).collect()
    totals = np.zeros(max((r["task"] for r in ends), default=-1) + 1, np.int64)
    for r in ends:
        totals[r["task"]] = r["n"]
    return np.cumsum(totals) - totals, int(totals.sum())


class _Stretch:
    """Tokens of a batch of the stream: where its documents stand, and their bytes."""

    def __init__(self, batch: pa.RecordBatch, offsets: np.ndarray):
        ids = batch.column("ids").cast(pa.large_binary())
        self.edges = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:ids.offset + len(ids) + 1]
        self.data = memoryview(ids.buffers()[2])
        self.sizes = np.diff(self.edges) // _ID_BYTES
        self.places = offsets[batch.column("task").to_numpy()] + batch.column("before").to_numpy()

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """First documents of runs that follow each other in the stream, and the runs' tokens."""
        gaps = np.flatnonzero(self.places[1:] != self.places[:-1] + self.sizes[:-1]) + 1
        first = np.concatenate(([0], gaps))
        return first, np.add.reduceat(self.sizes, first)

    def parts(self, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[memoryview]:
        """The ids from ``start`` to ``end`` in the stream, each counted from its document on."""
        first = self.edges[doc] + (start - self.places[doc]) * _ID_BYTES
        last = first + (end - start) * _ID_BYTES
        return [self.data[a:b] for a, b in zip(first.tolist(), last.tolist())]


def cut_stream(stream: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cuts an encoded stream into sequences of ``size`` tokens; one row per piece.

    Returns ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence). All
    sequences are full, but for at most one of each smaller power of two. An empty stream gives no
    rows.
    """
    offsets, total = _task_offsets(stream)
    shared = stream.sparkSession.sparkContext.broadcast((offsets, Windows(total, size)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets, windows = shared.value
        for batch in batches:
            docs = _Stretch(batch, offsets)
            doc, window, start, end = windows.cut(docs.places, docs.sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start - docs.places[doc]),
                 pa.array(end - start),
                 pa.array(map(zlib.crc32, docs.parts(doc, start, end)), pa.int64()),
                 pa.array(docs.sizes[doc]), pa.array(window),
                 pa.array(start - windows.start(window))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    id_type = stream.schema["doc_id"].dataType.simpleString()
    return stream.mapInArrow(
        run, f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint")


def stream_sequences(stream: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(sequence_id, ids)``: every sequence's tokens, as little-endian 32-bit integers.

    Sequences that lie within one batch of a task come out whole. Only the parts at a batch's two
    ends are boundary records, which are brought together and joined.
    """
    offsets, total = _task_offsets(stream)
    shared = stream.sparkSession.sparkContext.broadcast((offsets, Windows(total, size)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets, windows = shared.value
        for batch in batches:
            if not len(batch):
                continue
            docs = _Stretch(batch, offsets)
            first, sizes = docs.runs()
            of, window, start, end = windows.cut(docs.places[first], sizes)
            whole = end - start == windows.start(window + 1) - windows.start(window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(window), pa.array(start), pa.array(whole),
                 pa.array(map(bytes, docs.parts(first[of], start, end)), pa.binary())],
                ["sequence_id", "start", "whole", "ids"])

    parts = materialize(stream.mapInArrow(
        run, "sequence_id bigint, start bigint, whole boolean, ids binary"), "sequence-parts")
    in_order = F.array_sort(F.collect_list(F.struct("start", "ids")))
    joined = parts.where("not whole").groupBy("sequence_id").agg(F.aggregate(
        in_order, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
    return parts.where("whole").select("sequence_id", "ids").union(joined)


def concatenated_documents(spark: SparkSession, data_dir: str,
                           tokenizer_dir: str | None = None) -> DataFrame:
    """All documents under the byte-level vocabulary, cut into sequences of 2048 tokens."""
    stream = encode_stream(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"), end_id=1)
    return cut_stream(stream)
