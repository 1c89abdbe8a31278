"""Reading the nine raw inputs with declared schemas, and their canonical form.

A folder holds one Parquet file (or folder) per input, named ``<input>.parquet``. The declared
schema is applied at read, so a file whose columns do not cast fails the scan instead of
silently changing type; only the columns a plan uses are read (Parquet column pruning), and
filters on raw columns reach the scan.
"""

from __future__ import annotations

import dataclasses
import logging
import os
from functools import reduce
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outreach.functions.text import normalize_id
from outreach.schemas import CODE_COLUMNS, ID_COLUMNS, INPUT_NAMES, RAW_SCHEMAS

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input exactly as stored, under its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def schema_differences(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """How the stored input differs from its declared schema (from file metadata only).

    Missing columns, columns of another type and extra columns are listed and logged; a
    declared read of a column whose stored type cannot be read as declared fails the scan.
    """
    stored = {f.name: f.dataType for f in
              spark.read.parquet(table_path(data_dir, name)).schema.fields}
    notes = []
    for f in RAW_SCHEMAS[name].fields:
        if f.name not in stored:
            notes.append(f"{name}.{f.name}: missing (read as null)")
        elif stored[f.name] != f.dataType:
            notes.append(f"{name}.{f.name}: stored {stored[f.name].simpleString()}, "
                         f"declared {f.dataType.simpleString()}")
    notes += [f"{name}.{c}: not declared (ignored)" for c in stored
              if c not in RAW_SCHEMAS[name].names]
    for n in notes:
        log.warning("input schema: %s", n)
    return notes


def _has_other_types(stored: StructType, declared: StructType) -> bool:
    return any(f.name in declared.names and f.dataType != declared[f.name].dataType for f in stored)


def read_reported(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input under its declared schema, also where some of its files have other types.

    Such files are read as stored and cast. Values that don't fit become null; the rows that hold
    them are counted and logged with their file. Files are only looked at one by one if the types of
    all of them, which Spark compares in one job, are not as declared.
    """
    path, declared = table_path(data_dir, name), RAW_SCHEMAS[name]
    try:
        stored = spark.read.option("mergeSchema", True).parquet(path).schema
        if not _has_other_types(stored, declared):
            return read_raw(spark, data_dir, name)
    except (PySparkException, Py4JJavaError) as err:
        if "MERGE_SCHEMA" not in str(err):
            raise
    as_declared, frames = [], []
    for file in map(unquote, read_raw(spark, data_dir, name).inputFiles()):
        df = spark.read.parquet(file)
        if not _has_other_types(df.schema, declared):
            as_declared.append(file)
            continue
        cast = {f.name: F.col(f.name).try_cast(f.dataType) if f.name in df.columns
                else F.lit(None).cast(f.dataType) for f in declared}
        lost = [F.col(c).isNotNull() & cast[c].isNull() for c in declared.names if c in df.columns]
        rows, failing = df.agg(F.count(F.lit(1)), F.count_if(reduce(or_, lost))).first()
        log.warning("%s: %d of %d rows in %s do not fit the declared schema", name, failing, rows, file)
        frames.append(df.select(*[column.alias(c) for c, column in cast.items()]))
    if as_declared:
        frames.append(spark.read.schema(declared).parquet(*as_declared))
    return reduce(DataFrame.union, frames)


def canonicalize(df: DataFrame, name: str) -> DataFrame:
    """Trims identifier and code columns; a value that is then blank becomes null.

    Column names and order are unchanged; every other column is copied as is (``reader_id`` of
    rep chats in particular stays raw, because blank readers carry meaning).
    """
    ids = set(ID_COLUMNS.get(name, ()))
    codes = set(CODE_COLUMNS.get(name, ()))
    cols = []
    for c in df.columns:
        if c in ids:
            cols.append(normalize_id(c).alias(c))
        elif c in codes:
            cols.append(normalize_id(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


# Inputs that may be absent: a missing contact log means nobody was contacted.
OPTIONAL_INPUTS = ("contact_log",)


def read_canonical(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input in canonical form. An absent optional input reads as an empty table."""
    try:
        return canonicalize(read_raw(spark, data_dir, name), name)
    except AnalysisException as err:
        if name in OPTIONAL_INPUTS and "PATH_NOT_FOUND" in str(err):
            log.warning("optional input %s is missing in %s; it is read as empty", name,
                        data_dir)
            return spark.createDataFrame([], RAW_SCHEMAS[name])
        raise


@dataclasses.dataclass(frozen=True)
class Inputs:
    """The nine canonical inputs of a run, as lazy DataFrames."""

    rep_roster: DataFrame
    hospital_assignments: DataFrame
    hospital_directory: DataFrame
    plan_purchases: DataFrame
    doctor_users: DataFrame
    meeting_requests: DataFrame
    doctor_chats: DataFrame
    rep_chats: DataFrame
    contact_log: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "StoredInputs":
        return StoredInputs(spark, data_dir)

    def frames(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in INPUT_NAMES}


class StoredInputs:
    """The nine canonical inputs stored in ``data_dir``; each is opened on first use, so a
    job only lists and scans the tables it needs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = read_canonical(self._spark, self._data_dir, name)
        return self._opened[name]

    def frames(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in INPUT_NAMES}
