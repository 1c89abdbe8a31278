"""The daily run and the jobs that write tables.

``outreach_run`` reads the nine inputs, rebuilds the three master tables, writes the doctor
table with fresh meeting times, exports the active, Case 1 and Case 2 doctor lists and the
report, and records row counts per step. Each run writes to a folder of its own, which becomes the
current one when all of it is written: an aborted run leaves the previous outputs as they were.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outreach.functions.text import normalize_id
from outreach.jobs.common import chain as load_chain
from outreach.jobs.common import output_dir
from outreach.plans import doctors, targets
from outreach.plans.chain import Chain
from outreach.plans.events import doctor_figures, event_figures, rep_figures
from outreach.plans.metrics import engagement_counts
from outreach.plans.metrics import funnel_metrics as funnel
from outreach.rules import DEFAULT, Settings
from outreach.session import materialize, run_dir
from outreach.schemas import (CASE2_EXPORT_HEADERS, DOCTOR_EXPORT_HEADERS, INPUT_NAMES, RAW_SCHEMAS,
                              REPORT_EXPORT_HEADERS, SOURCE_HEADERS)
from outreach.sources import files, sinks
from outreach.sources.exports import load_numbered_export, read_export, typed_columns
from outreach.sources.tables import Inputs, read_canonical, read_raw, table_path

log = logging.getLogger(__name__)

MASTER_TABLES = ("rep_master", "hospital_coverage", "purchase_labels")


def report_stray_files(inputs: Inputs, settings: Settings) -> list[str]:
    """Names of roster and assignment files that match no shard pattern (logged)."""
    def stray(df: DataFrame, pattern: str) -> DataFrame:
        return (df.select("source_file")
                .where(~F.col("source_file").rlike(rf"^(?:{pattern})\z")).distinct())

    names = [r.source_file for r in
             stray(inputs.rep_roster, settings.roster_shard_pattern)
             .union(stray(inputs.hospital_assignments, settings.assignment_shard_pattern))
             .collect()]
    for name in names:
        log.warning("ignored file that matches no shard pattern: %s", name)
    return names


def write_masters(chain: Chain, out_dir: str) -> dict[str, DataFrame]:
    """Replaces the three master tables under ``out_dir``; returns them read back."""
    return {name: sinks.write_table(getattr(chain, name), os.path.join(out_dir, name))
            for name in MASTER_TABLES}


def master_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuilds and replaces the three master tables; one row per table with its row count."""
    out_dir = out_dir or output_dir(spark)
    c = load_chain(spark, data_dir)
    report_stray_files(c.inputs, c.settings)
    written = write_masters(c, out_dir)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in written.items()]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def table_overwrite(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Writes the purchase labels as a table replacing its content; returns it read back."""
    target = target or os.path.join(output_dir(spark), "tables", "purchase_labels")
    return sinks.write_table(load_chain(spark, data_dir).purchase_labels, target)


def doctor_meeting_writeback(spark: SparkSession, data_dir: str,
                             target: str | None = None) -> DataFrame:
    """Writes the doctor table with fresh ``last_meeting_at`` to a new location; returns it."""
    target = target or run_dir(spark, "doctor_users")
    fresh = doctors.doctor_meeting_writeback(read_raw(spark, data_dir, "doctor_users"),
                                             read_canonical(spark, data_dir, "meeting_requests"))
    return sinks.write_new_version(fresh, target)


def column_writeback(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The doctor table with ``last_message_at`` replaced by each doctor's latest chat.

    Matches on the trimmed doctor ID. The result is the new version under ``target``, for which only
    files with a changed row are written.
    """
    target = target or run_dir(spark, "doctor_users")
    chats = read_canonical(spark, data_dir, "doctor_chats").where(F.col("doctor_id").isNotNull())
    updates = sinks.updates_by_key(
        chats.groupBy("doctor_id").agg(F.max("updated_at").alias("last_message_at")),
        "doctor_id", "last_message_at")
    return sinks.write_changes(
        read_raw(spark, data_dir, "doctor_users"),
        lambda rows: sinks.replace_by_key(rows, updates, "doctor_id", "last_message_at",
                                          key_of=normalize_id("doctor_id")),
        "last_message_at", target)


def report_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Exports the report as headed CSV text under the export headers; returns it read back."""
    target = target or run_dir(spark, "exports", "report")
    sinks.export_text(load_chain(spark, data_dir).hospital_suggestions, target,
                      REPORT_EXPORT_HEADERS)
    return files.read_text_export(spark, target)


def write_engagement(chain: Chain, events: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """The new buyers' engagement, written once, and the counts taken on the way.

    ``events`` holds ``event_figures``; the rep chats are read here.
    """
    engaged = targets.with_rep_figures(chain.new_buyers, rep_figures(events), chain.inputs.rep_chats)
    seen = Observation("engagement")
    counted = engaged.observe(seen, *engagement_counts(engaged, chain.settings))
    return materialize(counted, "rep_engagement"), seen.get


def funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts along the run; each event table is read once."""
    c = load_chain(spark, data_dir)
    events, _ = _together(
        lambda: materialize(event_figures(c.inputs.doctor_chats, c.inputs.meeting_requests,
                                          c.settings), "event_figures"),
        lambda: c.new_buyers)
    engagement, counted = write_engagement(c, events)
    return funnel(c.with_tables(
        new_buyers=c.new_buyers, rep_engagement=engagement,
        doctor_enrichment=doctors.with_latest_activity(c.inputs.doctor_users,
                                                       doctor_figures(events))), counted)


def _together(*steps: Callable[[], object]) -> list:
    """Runs independent write steps as concurrent Spark jobs; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def outreach_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 settings: Settings = DEFAULT) -> DataFrame:
    """The daily job: nine inputs to eight outputs; returns the report read back.

    ``sinks.current_version(spark, out_dir)`` is the folder of the last complete run.

    Each event table is read once. Intermediate results used by several outputs (event figures, the
    enriched doctors, the new buyers, the target list and its coverage) are written once to the shared folder and read back, which cuts their
    lineage, means a lost executor recomputes only from there, and gives the planner their
    real sizes. Outputs that do not depend on each other are written as concurrent jobs.
    """
    out_dir = out_dir or output_dir(spark)
    run_id = uuid.uuid4().hex
    inputs = Inputs.load(spark, data_dir)
    base = Chain(inputs, settings, materialize)

    def out(*parts: str) -> str:
        return os.path.join(out_dir, f"run-{run_id}", *parts)

    rows = {name: Observation(name) for name in (*MASTER_TABLES, "doctor_users", "report")}

    def write(df: DataFrame, name: str) -> DataFrame:
        return sinks.write_new_version(df, out(name), rows.get(name))

    _, rep_master, coverage, labels, events = _together(
        lambda: report_stray_files(inputs, settings),
        lambda: write(base.rep_master, "rep_master"),
        lambda: write(base.hospital_coverage, "hospital_coverage"),
        lambda: write(base.purchase_labels, "purchase_labels"),
        lambda: materialize(event_figures(inputs.doctor_chats, inputs.meeting_requests, settings),
                            "event_figures"))
    masters = {"rep_master": rep_master, "hospital_coverage": coverage, "purchase_labels": labels}
    buying = base.with_tables(**masters)
    enriched, (engagement, counted) = _together(
        lambda: materialize(doctors.with_latest_activity(inputs.doctor_users, doctor_figures(events)),
                            "doctor_enrichment"),
        lambda: write_engagement(buying, events))
    c = base.with_tables(**masters, doctor_enrichment=enriched, new_buyers=buying.new_buyers,
                         rep_engagement=engagement)
    c.target_coverage  # with the target list, written once before the steps sharing them

    fresh_doctors = doctors.with_latest_meetings(read_raw(spark, data_dir, "doctor_users"),
                                                 doctor_figures(events))
    active = materialize(c.active_doctors, "active_doctors")
    report, metrics, *_ = _together(
        lambda: write(c.hospital_suggestions, "report"),
        lambda: write(funnel(c, counted), "run_metrics"),
        lambda: write(fresh_doctors, "doctor_users"),
        lambda: sinks.export_text(active, out("exports", "active_doctors"),
                                  DOCTOR_EXPORT_HEADERS),
        lambda: sinks.export_text(c.purchased_hospital_doctors, out("exports", "case1"),
                                  DOCTOR_EXPORT_HEADERS),
        lambda: sinks.export_text(c.other_hospital_doctors, out("exports", "case2"),
                                  CASE2_EXPORT_HEADERS))
    sinks.export_text(report, out("exports", "report"), REPORT_EXPORT_HEADERS)

    for k, v in metrics.first().asDict().items():
        log.info("run %s: %s = %s", run_id, k, v)
    counts = {name: seen.get["rows"] for name, seen in rows.items()} | {"active_doctors": active.count()}
    manifest = metrics.select(F.lit(run_id).alias("run_id"), F.lit(settings.as_of).alias("as_of"),
                              "target_rows", *[F.lit(n).cast("bigint").alias(f"{name}_rows")
                                               for name, n in counts.items()])
    write(manifest, "_manifest")
    sinks.set_current(spark, out_dir, f"run-{run_id}")
    return report


def outreach_from_exports(spark: SparkSession, exports_dir: str, out_dir: str | None = None,
                          settings: Settings = DEFAULT) -> DataFrame:
    """The daily job started from a folder of CSV exports; returns the report.

    The exports are first written as typed tables, as the run reads some inputs several times. Values
    that don't fit their column's type become null; their number per column is logged.
    """
    tables = run_dir(spark, "work", "typed_exports")

    def write(name: str) -> None:
        misfits = Observation(f"misfits_{name}") if typed_columns(name) else None
        read_export(spark, exports_dir, name, settings, misfits).write.parquet(table_path(tables, name))
        for column, n in (misfits.get if misfits else {}).items():
            if n:
                log.warning("%s: %d values of %s do not fit its type and are null", name, n, column)

    _together(*[lambda name=name: write(name) for name in INPUT_NAMES])
    return outreach_run(spark, tables, out_dir, settings)


CHAT_EXPORT_FILE = "rep_chats.csv"


def chat_export_load(spark: SparkSession, exports_dir: str, target: str | None = None) -> DataFrame:
    """Loads a rep chat export cut into ``rep_chats_1.csv``, ``rep_chats_2.csv``, … as a typed table.

    The table replaces the earlier one under ``target`` and keeps each record's number in the export.
    Records that don't fit are written to ``<target>_set_aside``, the counts per file to
    ``<target>_files``.
    """
    target = target or os.path.join(output_dir(spark), "rep_chats")
    schema = T.StructType([f for f in RAW_SCHEMAS["rep_chats"] if f.name != "row_no"])
    load = load_numbered_export(spark, exports_dir, CHAT_EXPORT_FILE, SOURCE_HEADERS["rep_chats"],
                                schema)
    sinks.write_table(load.set_aside, f"{target}_set_aside")
    # One row per file.
    for r in sinks.write_table(load.files, f"{target}_files").orderBy("file_number").collect():
        log.info("%s: %d records loaded, %d set aside", r.file_name, r.loaded, r.set_aside)
    return sinks.write_table(load.rows, target)
