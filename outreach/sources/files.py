"""File sources: folder catalogs and CSV exports read as Spark scans.

The exports arrive as headed CSV files, some split into yearly shards whose column order can
differ between years. Values are read as text (no type guessing unless asked), every row keeps
the name of the file it came from, and shards are bound to columns by header name, never by
position.
"""

from __future__ import annotations

import csv
import dataclasses
import logging
import os
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outreach.operators.ranking import global_rank
from outreach.operators.relational import drop_junk_columns, union_by_name
from outreach.session import materialize
from outreach.sources.records import csv_records

log = logging.getLogger(__name__)

CATALOG_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                               T.StructField("path", T.StringType())])


def file_name_of_row() -> Column:
    """The plain name of the file a row was read from.

    Spark reports file names percent-encoded (a space reads ``%20``); a literal ``+`` is kept
    as is, so it is protected before decoding.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


_CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _csv_reader(spark: SparkSession, multi_line: bool):
    """Reader for headed CSV exports: doubled quotes, padding kept, nothing inferred."""
    return spark.read.options(header=True, multiLine=multi_line, **_CSV_OPTIONS)


#: Multi-line files above this size are read in blocks of it, by one task each.
BLOCK_BYTES = 64 << 20


def _scan_multiline(spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None,
                    lineage: str = "file_name", **options: object) -> DataFrame:
    """Reads headed CSV files that share one header, and whose quoted fields may hold line breaks.

    Adds the file name as ``lineage``, and ``record_no``, which grows with the lines of a file.
    """
    reader = _csv_reader(spark, True).options(**options)
    schema = schema or reader.csv(list(paths)).schema
    sizes = spark.read.format("binaryFile").load(list(paths)).select("path", "length").collect()
    large = [r.path for r in sizes if r.length > BLOCK_BYTES]
    frames, whole = [], [r.path for r in sizes if r.length <= BLOCK_BYTES] if large else list(paths)
    for path in large:
        df = csv_records(spark, path, schema, _CSV_OPTIONS | options, BLOCK_BYTES)
        if df is None:
            whole.append(path)
        else:
            frames.append(df.withColumn(lineage, F.lit(path.rsplit("/", 1)[-1])))
    if whole:
        frames.append(reader.schema(schema).csv(whole).select(
            "*", F.monotonically_increasing_id().alias("record_no"), file_name_of_row().alias(lineage)))
    return reduce(DataFrame.union, frames)


def list_files(spark: SparkSession, folder: str, pattern: str | None = None,
               exact_name: str | None = None) -> DataFrame:
    """Files directly in ``folder`` (``file_name``, ``path``), optionally filtered by a
    whole-name regular expression or an exact name.

    The listing comes from Spark's file index (file contents are never read), so empty files
    are listed too; one row per file.
    """
    try:
        listed = spark.read.format("binaryFile").load(folder).inputFiles()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            listed = []
        else:
            raise
    rows = [(unquote(p.rstrip("/").rsplit("/", 1)[-1]), unquote(p)) for p in listed]
    files = spark.createDataFrame(rows, CATALOG_SCHEMA)
    if exact_name is not None:
        files = files.where(F.col("file_name") == exact_name)
    if pattern is not None:
        files = files.where(F.col("file_name").rlike(
            rf"^(?:{pattern.lstrip('^').rstrip('$')})\z"))
    return files


def file_catalog(spark: SparkSession, folder: str, pattern: str | None = None,
                 exact_name: str | None = None) -> DataFrame:
    """Matching files with their 1-based position in code-point order of name. No cap."""
    files = list_files(spark, folder, pattern, exact_name)
    return global_rank(files, [F.col("file_name").asc()], "file_order") \
        .select("file_name", "file_order")


def _paths(files: DataFrame) -> list[tuple[str, str]]:
    """File names and paths to plan scans over (file metadata only, one row per file)."""
    return sorted((r.file_name, r.path) for r in files.select("file_name", "path").collect())


def scan_csv_with_lineage(spark: SparkSession, paths: Sequence[str],
                          headers: dict[str, str] | None = None,
                          schema: T.StructType | None = None, multi_line: bool = False,
                          lineage: str = "source_file") -> DataFrame:
    """Reads headed CSV files that share one header; adds the file name as ``lineage``.

    ``headers`` maps source headers to output names (others are kept as they are). Without a
    schema every value stays text, an empty field reads as null.
    """
    if multi_line:
        df = _scan_multiline(spark, paths, schema, lineage).drop("record_no")
        return df.select(*[F.col(f"`{c}`").alias((headers or {}).get(c, c)) for c in df.columns])
    reader = _csv_reader(spark, multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(list(paths))
    renamed = [F.col(f"`{c}`").alias((headers or {}).get(c, c)) for c in df.columns]
    return df.select(*renamed, file_name_of_row().alias(lineage))


def read_named_csv(spark: SparkSession, folder: str, file_name: str, headers: dict[str, str],
                   multi_line: bool = False) -> DataFrame:
    """Reads the one file called ``file_name`` in ``folder``; raises if there is none.

    Spurious columns (a blank-header index column reads as ``_c0``) are dropped, headers are
    renamed, values stay text. With ``multi_line``, ``record_no`` grows with the lines.
    """
    found = _paths(list_files(spark, folder, exact_name=file_name))
    if not found:
        raise FileNotFoundError(f"required file {file_name!r} not found in {folder}")
    path = found[0][1]
    df = drop_junk_columns(_scan_multiline(spark, [path]).drop("file_name") if multi_line
                           else _csv_reader(spark, False).csv(path))
    return df.select(*[F.col(f"`{c}`").alias(headers.get(c, c)) for c in df.columns])


@dataclasses.dataclass(frozen=True)
class ShardScan:
    frame: DataFrame
    skipped: tuple[tuple[str, str], ...]  # (file name, reason)


#: Headers read at the same time, one small job each.
HEADER_JOBS = 8


def read_headers(spark: SparkSession, files: DataFrame) -> dict[str, tuple[str, ...]]:
    """Header of every listed file, whole and through Spark's own file access.

    Each job stops after the first line. An empty file gives an empty header; a file or file
    system that Spark cannot read is an error, as its rows would otherwise be missed.
    """
    def header(path: str) -> tuple[str, ...]:
        line = spark.read.text(path).first()
        return tuple(next(csv.reader([line[0].lstrip("\ufeff").rstrip("\r")]), [])) if line else ()

    paths = [path for _, path in _paths(files)]
    with ThreadPoolExecutor(max_workers=HEADER_JOBS) as pool:
        return dict(zip(paths, pool.map(header, paths)))


def scan_shards(spark: SparkSession, folder: str, pattern: str, headers: dict[str, str],
                lineage: str = "source_file", multi_line: bool = False) -> ShardScan:
    """All shards whose whole name matches ``pattern``, bound to columns by header name.

    Files are grouped by header; each group is one scan, and the groups are stacked by column
    name. Empty files and files whose header lacks the key column are skipped and reported.
    No matching file gives an empty frame with the output columns.
    """
    out_cols = list(headers.values())
    key_header = next(iter(headers))
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    skipped: list[tuple[str, str]] = []
    listed = list_files(spark, folder, pattern)
    headers_of = read_headers(spark, listed)
    for name, path in _paths(listed):
        header = headers_of[path]
        if not header:
            skipped.append((name, "empty"))
        elif key_header not in header:
            skipped.append((name, "unreadable: header lacks " + key_header))
        else:
            groups[header].append(path)
    for name, reason in skipped:
        log.warning("skipped shard %s (%s)", name, reason)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in out_cols + [lineage]])
    frames = []
    for header, paths in groups.items():
        df = scan_csv_with_lineage(spark, paths, headers, multi_line=multi_line, lineage=lineage)
        frames.append(df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string")
                                  .alias(c) for c in out_cols], lineage))
    if not frames:
        return ShardScan(spark.createDataFrame([], schema), tuple(skipped))
    frame = frames[0]
    for f in frames[1:]:
        frame = frame.unionByName(f, allowMissingColumns=True)
    return ShardScan(frame, tuple(skipped))


@dataclasses.dataclass(frozen=True)
class NumberedScan:
    """``records`` of numbered files as text, and their ``files`` (``file_number``, ``file_name``)."""

    records: DataFrame
    files: DataFrame


def numbered_files(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """The files that ``file_name`` was cut into: ``chats.csv`` as ``chats_1.csv``, ``chats_2.csv``, …

    Raises ``FileNotFoundError`` with the name of the first file missing from the sequence.
    """
    stem, extension = os.path.splitext(file_name)
    pattern = rf"{re.escape(stem)}_([0-9]+){re.escape(extension)}"
    files = list_files(spark, folder, pattern).withColumn(
        "file_number", F.regexp_extract("file_name", pattern, 1).cast("bigint"))
    found = sorted(r.file_number for r in files.select("file_number").collect())
    if found != list(range(1, len(found) + 1)) or not found:
        missing = next(n for n in range(1, len(found) + 2) if n not in found)
        if missing > len(found) > 0:
            raise ValueError(f"files of {file_name} in {folder} must be numbered once each, from 1")
        raise FileNotFoundError(f"{stem}_{missing}{extension} not found in {folder}")
    return files


def scan_numbered_csv(spark: SparkSession, folder: str, file_name: str,
                      headers: dict[str, str]) -> NumberedScan:
    """Reads an export cut into numbered headed files; quoted fields may hold line breaks.

    ``headers`` maps source headers to output columns, which are text; a column that a file lacks is
    null. ``record_no`` is the record's position in the whole export, files in order of number.
    ``broken_record`` holds the whole text of a record with more or fewer fields than its header.
    One task reads each file, and the records are written once, so numbers don't change on a retry.
    """
    files = numbered_files(spark, folder, file_name)
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path, header in read_headers(spark, files).items():
        if not set(header) & set(headers):
            raise ValueError(f"{path} has none of the headers {', '.join(headers)}")
        groups[header].append(path)
    frames = []
    for header, paths in groups.items():
        places = [f"field_{i}" for i in range(len(header))]
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*places, "broken_record")])
        df = (_csv_reader(spark, True).schema(schema).option("enforceSchema", True)
              .option("columnNameOfCorruptRecord", "broken_record").csv(paths))
        frames.append(df.select(
            file_name_of_row().alias("file_name"), F.monotonically_increasing_id().alias("__id"),
            *[(F.col(places[header.index(h)]) if h in header else F.lit(None).cast("string")).alias(c)
              for h, c in headers.items()], "broken_record"))
    records = materialize(union_by_name(frames), "numbered_records")
    # A file's records have ids without gaps, as one task reads them in order. One row per file here.
    sizes = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.min("__id").alias("first"))
    so_far = F.sum("n").over(Window.orderBy("file_number")) - F.col("n")
    shifts = files.join(sizes, "file_name").select(
        "file_name", (so_far - F.col("first") + 1).alias("__shift"))
    numbered = records.join(F.broadcast(shifts), "file_name").select(
        "file_name", (F.col("__id") + F.col("__shift")).alias("record_no"), *headers.values(),
        "broken_record")
    return NumberedScan(numbered, files.select("file_number", "file_name"))


def read_multiline_csv(spark: SparkSession, path: str, schema: T.StructType,
                       timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Reads a headed CSV whose quoted fields may hold line breaks, commas and quotes.

    One row per record, not per line. The declared schema types the values; empty text is
    null. A large file is read by many tasks.
    """
    df = _scan_multiline(spark, [path], schema, timestampNTZFormat=timestamp_format)
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in schema.fields])


def infer_csv_types(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Column types Spark infers from each CSV file's values (no schema declared).

    One row per (file, column): ``file_name``, ``position`` (1-based), ``column_name``,
    ``inferred_type``. Inference samples the data, so each file costs one pass.
    """
    rows = []
    for path in paths:
        schema = _csv_reader(spark, False).option("inferSchema", True).csv(path).schema
        name = path.rstrip("/").rsplit("/", 1)[-1]
        rows += [(name, i + 1, f.name, f.dataType.simpleString())
                 for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "file_name string, position bigint, column_name string, "
                                       "inferred_type string")


def read_optional_table(spark: SparkSession, source: str, id_header: str, time_header: str,
                        id_name: str = "rep_id", time_name: str = "sent_at") -> DataFrame:
    """Reads an optional log table (a Parquet path or a catalog table name).

    The ID column is the one whose trimmed, lower-cased name equals ``id_header``. A missing
    table or column gives zero rows with the two output columns, with a warning, never an
    error.
    """
    empty = spark.createDataFrame([], T.StructType([T.StructField(id_name, T.StringType()),
                                                    T.StructField(time_name, T.StringType())]))
    try:
        df = spark.read.parquet(source) if "/" in source else spark.table(source)
    except AnalysisException:
        log.warning("optional table %s is missing; nothing is read from it", source)
        return empty
    id_col = next((c for c in df.columns if c.strip().lower() == id_header), None)
    if id_col is None or time_header not in df.columns:
        log.warning("optional table %s lacks %s or %s; nothing is read from it",
                    source, id_header, time_header)
        return empty
    return df.select(F.col(f"`{id_col}`").cast("string").alias(id_name),
                     F.col(f"`{time_header}`").cast("string").alias(time_name))


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads a text export back as written: every value text, blank values as empty text."""
    df = _csv_reader(spark, True).option("nullValue", "\u0000").csv(path)
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
