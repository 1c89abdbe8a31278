"""Sinks: typed tables with versions, text exports and keyed write-back."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from outreach.functions.render import render_as_text
from outreach.operators.relational import drop_junk_columns
from outreach.session import materialize

log = logging.getLogger(__name__)


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def _location(p: str) -> tuple[str, str, str]:
    u = urlparse(p)
    return (u.scheme or "file", u.netloc, os.path.normpath(unquote(u.path)))


def _same_location(target: str, other: str) -> bool:
    """True when ``other`` is ``target`` or lies inside it."""
    ts, tn, tp = _location(target)
    os_, on, op = _location(other)
    return (ts, tn) == (os_, on) and (op == tp or op.startswith(tp.rstrip("/") + "/"))


def refuse_own_input(df: DataFrame, target: str) -> None:
    """Raises when ``target`` is, or contains, a file that ``df`` reads.

    Overwriting a location that the plan being written still reads destroys the data.
    """
    for f in df.inputFiles():
        if _same_location(target, f):
            raise ValueError(f"refusing to write {target}: the result reads {f}")


_VERSIONS = "folder string, set_at timestamp, reused array<string>"


def write_table(df: DataFrame, target: str) -> DataFrame:
    """Writes ``df`` as the new version of a typed table; returns that version.

    ``target`` is a path or a catalog name. Each version has a folder of its own and becomes current
    once it is complete, so frames over earlier versions stay readable and a failed write changes
    nothing. ``read_table`` reads the current version.

    A catalog name is a view of the current version, whose folders lie in the warehouse. A table that
    already has the name is kept under another one, which is logged.
    """
    if _is_path(target):
        folder = f"version-{uuid.uuid4().hex}"
        df.write.parquet(f"{target}/{folder}")
        set_current(df.sparkSession, target, folder)
        return df.sparkSession.read.parquet(f"{target}/{folder}")
    spark = df.sparkSession
    root = f"{spark.conf.get('spark.sql.warehouse.dir')}/versions/{target}"
    written = write_table(df, root)
    if spark.catalog.tableExists(target) and spark.catalog.getTable(target).tableType != "VIEW":
        *database, name = target.split(".")
        earlier = ".".join([*database, f"{name}_until_{uuid.uuid4().hex}"])
        log.warning("%s was a table of its own; it is now called %s", target, earlier)
        spark.sql(f"ALTER TABLE {target} RENAME TO {earlier}")
    spark.sql(f"CREATE OR REPLACE VIEW {target} AS "
              f"SELECT * FROM parquet.`{current_version(spark, root)}`")
    return written


def set_current(spark: SparkSession, target: str, folder: str, reused: list[str] = ()) -> None:
    """Makes ``folder`` the current version under ``target``, by adding one row to its log.

    ``reused`` names files outside the folder that belong to the version too.
    """
    (spark.createDataFrame([(folder, None, list(reused))], _VERSIONS)
     .withColumn("set_at", F.current_timestamp()).write.mode("append").parquet(f"{target}/_versions"))


def _latest(spark: SparkSession, target: str) -> Row:
    return (spark.read.schema(_VERSIONS).parquet(f"{target}/_versions")
            .orderBy(F.desc("set_at"), "folder").first())


def current_version(spark: SparkSession, target: str) -> str:
    """Path of the current version under ``target``."""
    return f"{target}/{_latest(spark, target)['folder']}"


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a table written by ``write_table`` or ``write_changes``."""
    if not _is_path(target):
        return spark.table(target)
    latest = _latest(spark, target)
    return spark.read.parquet(f"{target}/{latest['folder']}", *(latest["reused"] or ()))


def write_changes(table: DataFrame, change: Callable[[DataFrame], DataFrame], column: str,
                  target: str) -> DataFrame:
    """Writes ``change(table)`` as the new version under ``target``, copying only files that change.

    ``table`` reads Parquet files as they are. ``change`` gives each row a new value of ``column``
    and passes all other columns on. A first pass reads what that takes and finds the files with a
    row whose value differs; only they are rewritten. The other files belong to the new version where
    they are, so they must be kept as long as it is. No file of ``table`` is altered.
    """
    spark = table.sparkSession
    marked = table.select("*", F.col("_metadata.file_path").alias("__file"),
                          F.col(column).alias("__before"))
    differs = ~F.col(column).eqNullSafe(F.col("__before"))
    # At most one row per file, like the file listing that every scan holds.
    found = {_location(r[0]) for r in change(marked).where(differs).select("__file").distinct()
             .collect()}
    changed, kept = [], []
    for file in table.inputFiles():
        (changed if _location(file) in found else kept).append(unquote(file))
    log.info("%s: %d files rewritten, %d reused", target, len(changed), len(kept))
    rows = spark.read.schema(table.schema).parquet(*changed) if changed else table.limit(0)
    folder = f"version-{uuid.uuid4().hex}"
    change(rows).write.parquet(f"{target}/{folder}")
    set_current(spark, target, folder, kept)
    return read_table(spark, target)


def export_text(df: DataFrame, path: str, headers: dict[str, str] | None = None) -> None:
    """Writes a report as headed CSV: junk columns dropped, every value as text, null blank.

    ``headers`` renames columns to their export headers (others keep their names). Padding is
    written as is and text needing quotes is quoted with doubled inner quotes.
    """
    refuse_own_input(df, path)
    text = render_as_text(drop_junk_columns(df))
    text = text.select(*[F.col(f"`{c}`").alias((headers or {}).get(c, c)) for c in text.columns])
    (text.write.mode("overwrite")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def updates_by_key(updates: DataFrame, key: str, column: str) -> DataFrame:
    """``(key, column)`` with one row per key, as a written table.

    Identical updates for a key collapse; two different values for one key, null among them, raise
    ``ValueError``. ``updates`` is computed once.
    """
    some_null = (F.count(column) > 0) & (F.count(column) < F.count(F.lit(1)))
    written = materialize(updates.groupBy(key).agg(
        F.max(column).alias(column),
        ((F.min(column) != F.max(column)) | some_null).alias("__clash")), "updates")
    clash = written.where("__clash").first()
    if clash:
        raise ValueError(f"conflicting updates for {key}={clash[key]!r}")
    return written.select(key, column)


def replace_by_key(target: DataFrame, updates: DataFrame, key: str, column: str,
                   key_of: Column | None = None) -> DataFrame:
    """``target`` with ``column`` replaced by key from ``updates``, which has one row per key.

    Matched rows take the update, even a null one; unmatched rows keep their value; every
    other column and the column order are untouched. ``key_of`` computes the matching key on
    the target (default: its ``key`` column).
    """
    upd = updates.select(F.col(key).alias("__key"), F.col(column).alias("__value"),
                         F.lit(True).alias("__hit"))
    keyed = target.withColumn("__key", key_of if key_of is not None else F.col(key))
    joined = keyed.join(upd, "__key", "left")
    return joined.select(*[F.when(F.col("__hit"), F.col("__value")).otherwise(F.col(c)).alias(c)
                           if c == column else F.col(c) for c in target.columns])


def column_writeback(target: DataFrame, updates: DataFrame, key: str, column: str,
                     key_of: Column | None = None) -> DataFrame:
    """``replace_by_key`` with updates that may repeat; conflicting ones raise ``ValueError``."""
    return replace_by_key(target, updates_by_key(updates, key, column), key, column, key_of)


def write_new_version(df: DataFrame, path: str, rows: Observation | None = None) -> DataFrame:
    """Writes ``df`` to ``path`` (never one of its own inputs) and returns it read back.

    ``rows`` counts the rows while they are written.
    """
    refuse_own_input(df, path)
    if rows:
        df = df.observe(rows, F.count(F.lit(1)).alias("rows"))
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
