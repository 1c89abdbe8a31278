"""Packs documents' tokens into as few fixed-length training sequences as possible.

Only piece lengths are gathered, as a histogram with at most ``capacity`` rows. The packing is
planned on it (``packing_plan``) and then dealt out: the pieces of one length are numbered, and
each number has its place in the plan. Numbering works in groups of limited size, so a length shared
by a third of all pieces is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.llm.packing_plan import Filling, plan_packing
from outreach.llm.tokens import encoded_blocks, ids_crc32, share_tokenizer, tokenizer_file
from outreach.session import materialize

SEQUENCE_TOKENS = 1024
#: Pieces of one length that one task numbers, about.
GROUP_PIECES = 10_000


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int,
                  capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                  text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encodes documents and cuts those longer than ``capacity`` tokens into pieces.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32`` and, if asked for, the token ``ids``. Pieces hold ``capacity``
    tokens; a document's first piece may be shorter. ``end_id`` ends each document, so null and
    empty texts are one piece of one token.
    """
    encode = encoded_blocks(share_tokenizer(docs.sparkSession, tokenizer_path), end_id, "text")
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, bounds in encode(batches):
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            of = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = sizes - (pieces - 1) * capacity
            start = np.where(piece > 0, first[of] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[of])
            at = bounds[of] + start
            sums = [ids_crc32(ids[a:a + n]) for a, n in zip(at.tolist(), length.tolist())]
            columns = [block.column("doc_id").take(pa.array(of)), pa.array(piece.astype(np.int32)),
                       pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            if with_ids:  # pieces follow each other without a gap
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.append(at, len(ids)).astype(np.int32)),
                    pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    return (docs.select(F.col(id_col).alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
            .mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, "
                        "ids_crc32 bigint" + ", ids array<int>" * with_ids))


def _places(plan: list[Filling]) -> dict[str, np.ndarray]:
    """For each length, which pieces by number go to which bins and where in them."""
    rows, bin_id = [], 0
    for filling in plan:
        offset = 0
        for length, each in filling.pieces.items():
            rows.append((length, filling.bins * each, each, bin_id, offset))
            offset += length * each
        bin_id += filling.bins
    table = np.array(rows, np.int64).reshape(-1, 5)
    table = table[np.argsort(table[:, 0], kind="stable")]
    before = np.cumsum(table[:, 1]) - table[:, 1]
    lengths, first = np.unique(table[:, 0], return_index=True)
    return {"lengths": lengths, "first": before[first], "before": before, "each": table[:, 2],
            "bin": table[:, 3], "offset": table[:, 4]}


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
                length_col: str = "length") -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: each piece's place in a packed sequence.

    A sequence holds at most ``capacity`` tokens and has no gap before its last piece. Lengths
    must lie between 1 and ``capacity``. Repeated rows are packed like others; no pieces give no
    sequences. ``pieces`` is read more than once and should be a written table.
    """
    histogram = pieces.groupBy(F.col(length_col).alias("n")).count().collect()  # <= capacity rows
    places = pieces.sparkSession.sparkContext.broadcast(
        _places(plan_packing({r["n"]: r["count"] for r in histogram}, capacity)))

    salts = 1 + max((r["count"] for r in histogram), default=0) // GROUP_PIECES
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = materialize(pieces.select(*columns, F.col(length_col).cast("bigint").alias("__length"),
                                      F.floor(F.rand(0) * salts).cast("bigint").alias("__salt"),
                                      F.monotonically_increasing_id().alias("__row")), "dealt-pieces")
    group = ["__length", "__salt"]
    sizes = dealt.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    before = sizes.select(*group, (F.sum("__n").over(
        Window.partitionBy("__length").orderBy("__salt")) - F.col("__n")).alias("__before"))
    numbered = dealt.withColumn("__number", F.row_number().over(
        Window.partitionBy(*group).orderBy("__row")).cast("bigint") - 1)  # the same on every run
    numbered = numbered.join(before, group).withColumn(
        "__number", F.col("__number") + F.col("__before")).drop("__before", "__salt", "__row")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = places.value
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("__length", "__number"))
            number = number + p["first"][np.searchsorted(p["lengths"], length)]
            row = np.searchsorted(p["before"], number, side="right") - 1
            number = number - p["before"][row]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns),
                 pa.array(p["bin"][row] + number // p["each"][row]),
                 pa.array(p["offset"][row] + number % p["each"][row] * length)],
                [*columns, "sequence_id", "offset"])

    schema = pieces.select(*columns).schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the tokens of each packed sequence, from pieces cut with ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encodes, cuts and packs documents; one row per piece."""
    pieces = materialize(cut_documents(docs, tokenizer_path, end_id, capacity), "pieces")
    return pack_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """All documents under the byte-level vocabulary, packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"), end_id=2)
