"""The nine inputs read from the source systems' CSV exports.

The roster and the hospital assignments come as yearly shards, every other input as one file or, if
it is large, as numbered files. All of them may hold quoted line breaks. Columns are bound by header
name; null tokens and values that don't fit the declared type become null.
"""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outreach.functions.text import null_tokens_to_null
from outreach.rules import DEFAULT, Settings
from outreach.schemas import (CONTACT_LOG_ID_HEADER, CONTACT_LOG_TIME_HEADER, EXPORT_FILES,
                              RAW_SCHEMAS, SOURCE_HEADERS)
from outreach.sources.files import (list_files, read_named_csv, scan_numbered_csv, scan_shards)
from outreach.sources.tables import OPTIONAL_INPUTS

log = logging.getLogger(__name__)


def typed_columns(name: str) -> list[str]:
    """Columns of an input whose exported text may fail to fit their type."""
    return [f.name for f in RAW_SCHEMAS[name].fields
            if f.name != "row_no" and not isinstance(f.dataType, T.StringType)]


def _typed(df: DataFrame, name: str, misfits: Observation | None = None) -> DataFrame:
    """``df`` under the declared schema; absent columns are null, ``row_no`` is the line order.

    ``misfits`` counts, per typed column, the values lost because they don't fit.
    """
    def column(f: T.StructField):
        if f.name == "row_no":
            return F.col("record_no") if "record_no" in df.columns else F.monotonically_increasing_id()
        if f.name not in df.columns:
            return F.lit(None).cast(f.dataType)
        return null_tokens_to_null(f.name).try_cast(f.dataType)

    columns = {f.name: column(f) for f in RAW_SCHEMAS[name].fields}
    if misfits:
        df = df.observe(misfits, *[
            F.count_if(null_tokens_to_null(c).isNotNull() & columns[c].isNull()).alias(c)
            if c in df.columns else F.count_if(F.lit(False)).alias(c) for c in typed_columns(name)])
    return df.select(*[c.alias(n) for n, c in columns.items()])


def _contact_log(spark: SparkSession, folder: str) -> DataFrame:
    """The contact log, whose ID header may differ in case and padding; empty if it is missing."""
    name = "contact_log"
    empty = spark.createDataFrame([], RAW_SCHEMAS[name])
    try:
        df = read_named_csv(spark, folder, EXPORT_FILES[name], {}, multi_line=True)
    except FileNotFoundError:
        log.warning("%s is missing in %s; nobody counts as contacted", EXPORT_FILES[name], folder)
        return empty
    id_header = next((c for c in df.columns if c.strip().lower() == CONTACT_LOG_ID_HEADER), None)
    if id_header is None or CONTACT_LOG_TIME_HEADER not in df.columns:
        log.warning("%s lacks its ID or time column; nobody counts as contacted",
                    EXPORT_FILES[name])
        return empty
    names = SOURCE_HEADERS[name] | {id_header: "rep_id"}
    return _typed(df.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in df.columns]), name)


def read_export(spark: SparkSession, folder: str, name: str, settings: Settings = DEFAULT,
                misfits: Observation | None = None) -> DataFrame:
    """One input from its export files in ``folder``.

    Where ``<name>.csv`` is absent, its numbered files ``<name>_1.csv``, ``<name>_2.csv``, … are read,
    many at a time. Empty and unreadable shards are reported and skipped. A missing file is an error
    that names it, but for the contact log, which then is empty. ``misfits`` counts values that don't
    fit their type, for inputs with ``typed_columns``.
    """
    shards = {"rep_roster": settings.roster_shard_pattern,
              "hospital_assignments": settings.assignment_shard_pattern}
    if name in shards:
        scan = scan_shards(spark, folder, shards[name], SOURCE_HEADERS[name], multi_line=True)
        return _typed(scan.frame, name, misfits)
    if name in OPTIONAL_INPUTS:
        return _contact_log(spark, folder)
    file, headers = EXPORT_FILES[name], SOURCE_HEADERS[name]
    cut = file.replace(".csv", "_1.csv")
    if list_files(spark, folder, exact_name=file).isEmpty() \
            and not list_files(spark, folder, exact_name=cut).isEmpty():
        return _typed(scan_numbered_csv(spark, folder, file, headers).records, name, misfits)
    return _typed(read_named_csv(spark, folder, file, headers, multi_line=True), name, misfits)


@dataclasses.dataclass(frozen=True)
class ExportLoad:
    """An export split into typed ``rows`` and records ``set_aside``, with both counts per file."""

    rows: DataFrame
    set_aside: DataFrame
    files: DataFrame


def load_numbered_export(spark: SparkSession, folder: str, file_name: str, headers: dict[str, str],
                         schema: T.StructType) -> ExportLoad:
    """Types the records of an export that arrives as numbered files; none is lost or renumbered.

    A record is set aside, with its file, number, raw values and the ``misfits`` among its columns, if
    a value does not fit its type or it has more or fewer fields than the header. Text stays as it is,
    null tokens too; an empty field is null.
    """
    scan = scan_numbered_csv(spark, folder, file_name, headers)

    def value(f: T.StructField) -> Column:
        return F.nullif(F.col(f.name), F.lit("")).try_cast(f.dataType)

    misfits = F.array_compact(F.array(
        F.when(F.col("broken_record").isNotNull(), F.lit("number of fields")),
        *[F.when((F.col(f.name) != "") & value(f).isNull(), F.lit(f.name)) for f in schema.fields]))
    checked = scan.records.withColumn("misfits", misfits)
    fits = F.size("misfits") == 0
    counts = checked.groupBy("file_name").agg(F.count_if(fits).alias("loaded"),
                                              F.count_if(~fits).alias("set_aside"))
    files = scan.files.join(counts, "file_name", "left").select(
        "file_number", "file_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("loaded", "set_aside")])
    return ExportLoad(
        checked.where(fits).select("record_no", *[value(f).alias(f.name) for f in schema.fields]),
        checked.where(~fits).select("file_name", "record_no", "misfits", "broken_record",
                                    F.struct(*schema.names).alias("raw_values")),
        files)
