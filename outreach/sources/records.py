"""Large CSV files with quoted line breaks, read by many tasks.

Spark's multi-line reader gives each file to one task. Here the lines of a file are read in blocks, each
by one task. Whether a block begins inside a quoted field follows from how the blocks before it end, so
that is found first. Then the lines are joined to records, and Spark parses each record by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_QUOTED = '"(?:[^"]++|"")*+'
_FIELDS = f'(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+'
#: Lines that end inside a quoted field, if they begin outside of one and if they begin inside.
_OPENS = rf'\A{_FIELDS}{_QUOTED}\z'
_STAYS_OPEN = rf'\A(?:[^"]++|"")*+(?:\z|"[^,]*+,{_FIELDS}{_QUOTED}\z)'


def _lines(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """Lines of a file with the ``start`` and end of their block; those of a block stand in order.

    The blocks must be the same in every scan. Their size usually depends on the number of running
    executors, so the file is opened by a session with settings of its own.
    """
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.minPartitionNum", 1)
    reader.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    lines = reader.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_block_start").alias("start"))
    quote = F.contains("value", F.lit('"'))
    return spark.createDataFrame([], "value string, start bigint").union(lines).select(
        "*", (quote & F.col("value").rlike(_OPENS)).alias("opens"),
        (~quote | F.col("value").rlike(_STAYS_OPEN)).alias("stays_open"))


def _inside(opens: np.ndarray, stays_open: np.ndarray, state: bool) -> np.ndarray:
    """Whether each line begins inside a quoted field, and at last whether the line after them does."""
    out, done = np.empty(len(opens) + 1, bool), 0
    for i in np.flatnonzero(opens | ~stays_open):
        out[done:i + 1] = state
        state, done = bool(stays_open[i] if state else opens[i]), i + 1
    out[done:] = state
    return out


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches cut where a new block starts."""
    for batch in batches:
        starts = batch["start"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(starts)) + 1), len(starts)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield int(starts[a]), batch.slice(a, b - a)


def _flags(lines: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.asarray(lines[name], bool) for name in ("opens", "stays_open"))


def _block_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, whether it ends inside a quoted field if it begins outside of one, and if inside."""
    ends: dict[int, tuple[bool, bool]] = {}
    for start, lines in _runs(batches):
        ends[start] = tuple(bool(_inside(*_flags(lines), state)[-1])
                            for state in ends.get(start, (False, True)))
    yield pa.RecordBatch.from_pydict({
        "start": pa.array(ends, pa.int64()), "outside": pa.array([e[0] for e in ends.values()], pa.bool_()),
        "inside": pa.array([e[1] for e in ends.values()], pa.bool_())})


def _heads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block that begins inside a quoted field, its lines up to the end of that record.

    ``closes`` is set on the last of them; a record may also go on after the block.
    """
    closed = set()
    for start, lines in _runs(batches):
        if start not in closed:
            ends = np.flatnonzero(~_inside(*_flags(lines), True)[1:])
            if len(ends):
                closed.add(start)
                lines = lines.slice(0, int(ends[0]) + 1)
            closes = np.zeros(len(lines), bool)
            closes[-1] = len(ends) > 0
            yield pa.RecordBatch.from_pydict(
                {"start": lines["start"], "value": lines["value"], "closes": pa.array(closes)})


def _joined(lines: pa.Table, firsts: np.ndarray) -> pa.Array:
    """Records of which ``firsts`` are the first lines; the last one ends with the lines."""
    values = lines["value"].cast(pa.large_string()).combine_chunks()
    values = values if isinstance(values, pa.Array) else pa.concat_arrays(values.chunks)
    return pc.binary_join(pa.LargeListArray.from_arrays(
        pa.array([*firsts, len(lines)], pa.int64()), values), pa.scalar("\n", pa.large_string()))


def _record_joiner(inside: dict[int, bool], rest: dict[int, str], line_end: str):
    """Joins the lines of each block to records; ``rest`` is what later blocks hold of its last one.

    ``record_no`` is no more than the place of the record's first byte, and grows from record to record.
    Blank lines and the header, which is the first record, are left out.
    """
    def batch(records: pa.Array, numbers: np.ndarray, header: bool) -> pa.RecordBatch:
        if line_end == "\r\n":  # within fields too it is read as a line feed, as by Spark's own reader
            records = pc.replace_substring_regex(records, r"\r(\n|\z)", r"\1")
        kept = np.flatnonzero(np.asarray(pc.not_equal(records, "")))[int(header):]
        return pa.RecordBatch.from_pydict({"record": records.take(pa.array(kept)).cast(pa.string()),
                                           "record_no": pa.array(numbers[kept], pa.int64())})

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, number, state = None, None, 0, False

        def last() -> Iterator[pa.RecordBatch]:
            if held is not None:
                text = _joined(held, np.array([0]))[0].as_py() + rest[block]
                yield batch(pa.array([text], pa.large_string()), np.array([number]), number == 0)

        for start, lines in _runs(batches):
            if start != block:
                yield from last()
                block, held, number, state = start, None, start + (start > 0), inside[start]
            table = pa.Table.from_batches([lines])
            if held is not None:
                table, state = pa.concat_tables([held, table]), False
            begins_inside = _inside(*_flags(table), state)
            state, firsts = bool(begins_inside[-1]), np.flatnonzero(~begins_inside[:-1])
            held, after = None, number + len(table)
            if state and len(firsts):
                held, after = table.slice(int(firsts[-1])), number + int(firsts[-1])
                table, firsts = table.slice(0, int(firsts[-1])), firsts[:-1]
            if len(firsts):
                yield batch(_joined(table, firsts), number + firsts, number == 0)
            number = after
        yield from last()

    return join


def csv_records(spark: SparkSession, path: str, schema: T.StructType, options: dict[str, object],
                block_bytes: int) -> DataFrame | None:
    """The columns of ``schema``, in the order of the file, and ``record_no``, which grows line by line.

    Gives none for a file whose lines end in a lone carriage return: they can't be told apart here.
    """
    lines = _lines(spark, path, block_bytes)
    first = lines.where("start = 0").select("value").first()
    if first and "\r" in first.value[:-1]:
        return None
    line_end = "\r\n" if first and first.value.endswith("\r") else "\n"

    # To the driver goes one row per block, and of records that cross into a block the rest.
    ends = sorted(lines.select("start", "opens", "stays_open").mapInArrow(
        _block_ends, "start bigint, outside boolean, inside boolean").collect())
    inside, state = {}, False
    for block in ends:
        inside[block.start] = state
        state = block.inside if state else block.outside
    heads: dict[int, list] = {start: [] for start, begun in inside.items() if begun}
    if heads:
        for line in lines.where(F.col("start").isin(list(heads))).mapInArrow(
                _heads, "start bigint, value string, closes boolean").collect():
            heads[line.start].append(line)
    rest, text = {}, ""
    for start in sorted(inside, reverse=True):
        rest[start] = text
        head = heads.get(start, [])
        text = "".join("\n" + line.value for line in head) + (text if head and not head[-1].closes else "")

    places = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(schema))
    records = lines.mapInArrow(_record_joiner(inside, rest, line_end), "record string, record_no bigint")
    parsed = records.select("record_no", F.from_csv("record", places, {
        **{k: str(v) for k, v in options.items()}, "multiLine": "true", "lineSep": "\n"}).alias("r"))
    return parsed.select(*[F.col(f"r.c{i}").alias(f.name) for i, f in enumerate(schema)], "record_no")
