"""Jobs that keep per-key state while an input arrives as a stream.

Each job streams one or two stored inputs to completion (``availableNow``) into a state log
under the session's shared folder and returns the resulting state. Run again with the same
``state_dir`` after new files land, it continues from its checkpoint.
"""

from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from outreach.rules import DEFAULT, Settings
from outreach.session import run_dir
from outreach.sources.sinks import write_table
from outreach.sources.tables import table_path
from outreach.streaming import state as S

log = logging.getLogger(__name__)


def _run(spark: SparkSession, spec, state_dir: str, values) -> DataFrame:
    key, aggs, rows = spec
    log_path = os.path.join(state_dir, "log")
    query = S.run_keyed_state(rows, key, aggs, log_path, os.path.join(state_dir, "checkpoint"))
    query.awaitTermination()
    return S.current_state(spark, log_path, key, values)


def rep_chat_state_stream(spark: SparkSession, data_dir: str,
                          state_dir: str | None = None) -> DataFrame:
    """Per rep: unread total, last reader and latest chat, kept while rep chats stream in."""
    state_dir = state_dir or run_dir(spark, "streams", "rep_chat_state")
    chats = S.read_stream(spark, table_path(data_dir, "rep_chats"), "rep_chats")
    return _run(spark, S.rep_chat_state(chats), state_dir, S.REP_CHAT_STATE)


def doctor_contact_state_stream(spark: SparkSession, data_dir: str,
                                state_dir: str | None = None) -> DataFrame:
    """Per doctor: latest chat and latest fixed meeting, kept while both inputs stream in."""
    state_dir = state_dir or run_dir(spark, "streams", "doctor_contact_state")
    chats = S.read_stream(spark, table_path(data_dir, "doctor_chats"), "doctor_chats")
    meets = S.read_stream(spark, table_path(data_dir, "meeting_requests"), "meeting_requests")
    return _run(spark, S.doctor_contact_state(chats, meets), state_dir, S.DOCTOR_CONTACT_STATE)


def contact_log_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       settings: Settings = DEFAULT) -> DataFrame:
    """The suppression list as of ``settings.as_of``, kept while the contact log streams in.

    A missing log means that nobody was contacted.
    """
    state_dir = state_dir or run_dir(spark, "streams", "contact_log")
    try:
        log_rows = S.read_stream(spark, table_path(data_dir, "contact_log"), "contact_log")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        log.warning("there is no contact log in %s; nobody counts as contacted", data_dir)
        return spark.createDataFrame([], "rep_id string")
    contacts = _run(spark, S.contact_log_state(log_rows), state_dir, ("log_rows",))
    return S.suppressed_reps(contacts, settings)


def chat_stall_alert_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            settings: Settings = DEFAULT) -> DataFrame:
    """Alerts for reps whose chats stood unread, kept up to date while rep chats stream in.

    Each run replaces the table ``<state_dir>/alerts``, so alerts that late chats disprove are gone
    from it and none is listed twice.
    """
    state_dir = state_dir or run_dir(spark, "streams", "chat_stall_alerts")
    chats = S.read_stream(spark, table_path(data_dir, "rep_chats"), "rep_chats")
    days = _run(spark, S.chat_day_state(chats), state_dir, S.CHAT_DAY_STATE)
    return write_table(S.stall_alerts(days, settings), os.path.join(state_dir, "alerts"))
