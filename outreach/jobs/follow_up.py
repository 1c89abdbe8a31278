"""Jobs around the daily run: input links before it; call lists, history and outcomes after it."""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.jobs.common import chain, output_dir
from outreach.plans import backfill, doctors, history, links, scores
from outreach.rules import DEFAULT, Settings
from outreach.schemas import HISTORY_SCHEMAS
from outreach.session import materialize, run_dir
from outreach.sources import sinks
from outreach.sources.tables import Inputs, table_path

log = logging.getLogger(__name__)


def _read_history(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMAS[name]).parquet(table_path(data_dir, name))


def rep_outreach_history(spark: SparkSession, data_dir: str, target: str | None = None,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Adds today's report to the archive and returns every run each rep appeared in.

    The archive with today's report is written as a new version of the table ``target``; the given
    archive stays as it is.
    """
    c = chain(spark, data_dir, settings)
    archive = history.add_report(_read_history(spark, data_dir, "report_archive"), c.target_list,
                                 settings)
    written = sinks.write_table(
        archive, target or os.path.join(output_dir(spark), "report_archive"))
    return history.rep_outreach_history(written, c.inputs.contact_log, settings)


def contact_outcomes(spark: SparkSession, data_dir: str,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Per contact, how the rep's requests and chats fared before and after it."""
    inputs = Inputs.load(spark, data_dir)
    return history.contact_outcomes(inputs.contact_log, inputs.meeting_requests, inputs.rep_chats,
                                    settings)


def response_scores(spark: SparkSession, data_dir: str, target: str | None = None,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Scores target reps by their chance of responding to a contact, and past contacts to compare.

    The model that scored the targets is written to ``<sinks.current_version(spark, target)>/model``,
    with the share of past contacts that it ranks rightly beside it.
    """
    target = target or os.path.join(output_dir(spark), "response_model")
    c = chain(spark, data_dir, settings)
    contacts = materialize(scores.contacts_to_score(
        history.contact_outcomes(c.inputs.contact_log, c.inputs.meeting_requests, c.inputs.rep_chats,
                                 settings), c.target_list, settings), "contacts")
    reps = contacts.select("rep_id")
    days = history.rep_event_days(c.inputs.meeting_requests.join(reps, "rep_id", "left_semi"),
                                  c.inputs.rep_chats.join(reps, "rep_id", "left_semi"), settings)
    scored, model = scores.response_scores(
        materialize(scores.contact_features(contacts, days), "contact_features"))
    scored = materialize(scored, "response_scores")
    share = scores.quality_share(scored)
    log.info("share of past contacts ranked rightly: %s", share)
    folder = f"version-{uuid.uuid4().hex}"
    if model:
        model.save(f"{target}/{folder}/model")
    spark.createDataFrame([(share,)], "quality_share double").write.parquet(f"{target}/{folder}/quality")
    sinks.set_current(spark, target, folder)
    return scored


def active_doctor_history(spark: SparkSession, data_dir: str,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Registered and active doctors per hospital as of each past doctor export."""
    inputs = Inputs.load(spark, data_dir)
    return history.active_doctor_history(_read_history(spark, data_dir, "doctor_exports"),
                                         inputs.doctor_chats, inputs.meeting_requests, settings)


def buyer_retention(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """By month of first purchase, how many buyers stay active and buy for more hospitals."""
    inputs = Inputs.load(spark, data_dir)
    return history.buyer_retention(inputs.plan_purchases, inputs.rep_chats, inputs.meeting_requests,
                                   settings)


def moved_doctor_leads(spark: SparkSession, data_dir: str,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Reps who already know a doctor that has moved to another hospital."""
    c = chain(spark, data_dir, settings)
    moved = materialize(history.moved_doctors(_read_history(spark, data_dir, "doctor_exports"),
                                              settings), "moved_doctors")
    return history.moved_doctor_leads(moved, c.inputs.meeting_requests, c.inputs.rep_chats,
                                      c.hospital_coverage, c.purchase_labels, settings)


def report_backfill(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2025, 1, 7),
                    last: dt.date = DEFAULT.as_of, target: str | None = None,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Replays the reports of the weekdays from ``first`` to ``last`` and stores them by day.

    Days stored earlier under ``target`` stay as they are, unless they are replayed.
    """
    target = target or os.path.join(output_dir(spark), "report_backfill")
    c = chain(spark, data_dir, settings)
    replayed = backfill.report_backfill(
        c.inputs, c.rep_master, c.hospital_coverage, _read_history(spark, data_dir, "doctor_exports"),
        first, last, materialize, settings)
    in_range = F.col("run_date").between(F.lit(first), F.lit(last))
    try:
        replayed = replayed.unionByName(sinks.read_table(spark, target).where(~in_range))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        log.info("%s holds no earlier reports", target)
    return sinks.write_table(replayed, target).where(in_range)


def doctor_call_list(spark: SparkSession, data_dir: str,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Per target rep, the active doctors it may approach at its hospitals."""
    c = chain(spark, data_dir, settings)
    inputs = c.inputs
    hospitals = materialize(links.rep_hospitals(c.target_list, c.hospital_coverage),
                            "rep_hospitals")
    nearby = inputs.doctor_users.join(hospitals.select("hospital_id"), "hospital_id", "left_semi")
    active = materialize(doctors.active_doctors(doctors.doctor_enrichment(
        nearby, inputs.doctor_chats, inputs.meeting_requests, settings,
        events_of_these_only=True), settings), "nearby_active_doctors")
    return links.doctor_call_list(hospitals, active, inputs.meeting_requests, inputs.rep_chats,
                                  settings)


def input_link_audit(spark: SparkSession, data_dir: str, target: str | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Counts blank and unknown IDs per input, and writes the rows that hold them to
    ``<target>/<table>``. The inputs stay as they are."""
    target = target or run_dir(spark, "unlinked")
    frames = links.audited_inputs(Inputs.load(spark, data_dir).frames(), settings)
    usage = materialize(links.id_usage(frames), "id_usage")
    for table, frame in frames.items():
        links.unlinked_rows(frame, table, usage).write.parquet(os.path.join(target, table))
    return links.input_link_audit(spark, usage, frames)
