"""Token ids as seekable zstandard files.

A file is a run of independent zstandard frames of little-endian unsigned 32-bit ids, followed by
two skippable frames: the documents' ids and token counts, and the standard seek table with each
frame's sizes and checksum. Any zstandard tool can unpack the whole file; a reader that wants
some documents fetches the two tables and decompresses only the frames those documents lie in.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.llm.tokens import encoded_blocks, ids_crc32, share_tokenizer, tokenizer_file
from outreach.session import run_dir

#: Tokens after which a frame is closed; a longer document has a frame of its own.
FRAME_TOKENS = 1 << 16

# The seekable format of zstandard: skippable frames, and a table that ends the file.
_DOCUMENTS_MAGIC = 0x184D2A50
_SEEK_MAGIC = 0x184D2A5E
_SEEKABLE_END = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FOOTER = struct.Struct("<IBI")
_SKIPPABLE = struct.Struct("<II")
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Stands for a missing document id.
_NO_ID = -1 << 63
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents' ids to an open binary file."""

    def __init__(self, file, frame_tokens: int = FRAME_TOKENS):
        self._file, self._frame_tokens = file, frame_tokens
        self._pack = zstandard.ZstdCompressor(level=3).compress
        self._entries: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int]] = []
        self._open: list[np.ndarray] = []
        self._tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        if self._tokens and self._tokens + len(ids) > self._frame_tokens:
            self._close_frame()
        self._open.append(ids)
        self._tokens += len(ids)
        self._documents.append((doc_id, len(ids)))

    def _close_frame(self) -> None:
        data = np.concatenate(self._open).astype("<u4").tobytes()
        packed = self._pack(data)
        self._file.write(packed)
        self._entries.append((len(packed), len(data), _checksum(data)))
        self._open, self._tokens = [], 0

    def finish(self) -> None:
        if self._open:
            self._close_frame()
        documents = self._pack(np.array(self._documents, _DOCUMENT).tobytes())
        self._file.write(_SKIPPABLE.pack(_DOCUMENTS_MAGIC, len(documents)) + documents)
        table = np.array(self._entries, _ENTRY).tobytes()
        self._file.write(_SKIPPABLE.pack(_SEEK_MAGIC, len(table) + _FOOTER.size) + table
                         + _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_END))


class TokenFile:
    """Reads documents from a seekable file; only the tables are read at first."""

    def __init__(self, file):
        self._file = file
        file.seek(0, 2)
        end = file.tell()
        frames, _, magic = _FOOTER.unpack(self._read(end - _FOOTER.size, _FOOTER.size))
        if magic != _SEEKABLE_END:
            raise ValueError("the file has no seek table")
        start = end - _FOOTER.size - frames * _ENTRY.itemsize
        self.frames = np.frombuffer(self._read(start, frames * _ENTRY.itemsize), _ENTRY)
        self._at = np.concatenate(([0], np.cumsum(self.frames["packed"], dtype=np.int64)))
        self._first = np.concatenate(([0], np.cumsum(self.frames["size"], dtype=np.int64))) // 4
        at = int(self._at[-1])
        magic, size = _SKIPPABLE.unpack(self._read(at, _SKIPPABLE.size))
        if magic != _DOCUMENTS_MAGIC:
            raise ValueError("the file has no document table")
        self._unpack = zstandard.ZstdDecompressor().decompress
        self.documents = np.frombuffer(self._unpack(self._read(at + _SKIPPABLE.size, size)),
                                       _DOCUMENT)

    def _read(self, at: int, size: int) -> bytes:
        self._file.seek(at)
        return self._file.read(size)

    def frame(self, number: int) -> np.ndarray:
        """The ids of one frame; a frame that doesn't match its checksum is an error."""
        packed = self._read(int(self._at[number]), int(self.frames["packed"][number]))
        data = self._unpack(packed)
        if _checksum(data) != self.frames["checksum"][number]:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(data, "<u4")

    def read(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(doc_id, start, ids)`` of the wanted documents, or of all, in file order."""
        ends = np.cumsum(self.documents["n_tokens"])
        rows = np.arange(len(ends)) if wanted is None else np.flatnonzero(
            np.isin(self.documents["doc_id"], list(wanted)))
        held, ids = -1, np.zeros(0, np.uint32)
        for row in rows.tolist():
            size = int(self.documents["n_tokens"][row])
            start = int(ends[row]) - size
            if size:
                number = int(np.searchsorted(self._first, start, side="right")) - 1
                if number != held:
                    held, ids = number, self.frame(number)
                at = start - int(self._first[number])
                yield int(self.documents["doc_id"][row]), start, ids[at:at + size]
            else:
                yield int(self.documents["doc_id"][row]), start, ids[:0]


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The folder's file system, from any task: a shared mount, HDFS, S3 or Google storage."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes documents' ids in ascending order of id; returns the list of files.

    One row per file: ``file``, ``first_id``, ``n_docs``, ``n_tokens`` and ``start``, the tokens
    of all files before it. Each attempt of a task writes under a new name and only finished
    files are listed, so repeated tasks do no harm. Null texts count as empty; every text ends
    with ``end_id``. Ids must be whole numbers; missing ones come first, and equal ids keep a row each.
    """
    spark = docs.sparkSession
    encode = encoded_blocks(share_tokenizer(spark, tokenizer_path), end_id, "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens.zst"
        n_docs = n_tokens = 0
        first = None
        with system.open_output_stream(f"{path}/{name}", compression=None) as file:
            writer = TokenFileWriter(file)
            for block, ids, bounds in encode(batches):
                doc_ids = block.column("doc_id").fill_null(_NO_ID).to_pylist()
                first = doc_ids[0] if first is None else first
                for doc_id, a, b in zip(doc_ids, bounds[:-1].tolist(), bounds[1:].tolist()):
                    writer.add(doc_id, ids[a:b])
                n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(ids)
            writer.finish()
        if n_docs:
            yield pa.RecordBatch.from_pydict({"file": [name], "first_id": [first],
                                              "n_docs": [n_docs], "n_tokens": [n_tokens]})

    files = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                         F.col(text_col).cast("string").alias("text"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(write, "file string, first_id bigint, n_docs bigint, n_tokens bigint"))
    files.write.parquet(f"{folder}/files")
    order = Window.orderBy("first_id", "file")  # one row per file
    return spark.read.parquet(f"{folder}/files").withColumn(
        "start", F.sum("n_tokens").over(order) - F.col("n_tokens"))


def _read_documents(files: DataFrame, folder: str, value: str,
                    values: Callable[[list[np.ndarray]], pa.Array]) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and a column made of the ids of all listed documents."""
    name_of_value = value.split()[0]

    def rows(some: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        doc_id, start, ids = zip(*some)
        return pa.RecordBatch.from_arrays(
            [pa.array([None if d == _NO_ID else d for d in doc_id], pa.int64()),
             pa.array(start, pa.int64()),
             pa.array(map(len, ids), pa.int64()), values(ids)],
            ["doc_id", "start", "n_tokens", name_of_value])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        for batch in batches:
            for name, before in zip(*(batch.column(c).to_pylist() for c in ("file", "start"))):
                with system.open_input_file(f"{path}/{name}") as file:
                    some: list[tuple[int, int, np.ndarray]] = []
                    size = 0
                    for doc_id, start, ids in TokenFile(file).read():
                        some.append((doc_id, before + start, ids))
                        size += len(ids)
                        if size > FRAME_TOKENS:
                            yield rows(some)
                            some, size = [], 0
                    if some:
                        yield rows(some)

    # A given number of partitions, as the short list of files would else be read by one task.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file", "start").repartition(tasks, "file").mapInArrow(
        read, f"doc_id bigint, start bigint, n_tokens bigint, {value}")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document in the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the tokens of all documents before it.
    """
    def lists(ids: list[np.ndarray]) -> pa.Array:
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                        pa.array(np.concatenate(ids).astype(np.int64)))

    return _read_documents(files, folder, "ids array<bigint>", lists)


def checked_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Like ``read_token_files``, with a checksum ``ids_crc32`` in place of the ids."""
    return _read_documents(files, folder, "ids_crc32 bigint",
                           lambda ids: pa.array(map(ids_crc32, ids), pa.int64()))


def document_token_files(spark: SparkSession, data_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents' ids under the lower-case vocabulary and reads the files back."""
    folder = run_dir(spark, "token-files")
    files = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder,
                              tokenizer_file(tokenizer_dir, "word_bpe_49k.json"), end_id=1)
    return checked_token_files(files, folder)
