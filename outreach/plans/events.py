"""Figures of doctors and reps from one pass over doctor chats and meeting requests.

The doctor table needs each doctor's latest chat and fixed meeting, the new buyers need what their
reps asked for. Both sides of a meeting request count towards their own figures in one aggregation,
so a job that needs both reads each event table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.rules import DEFAULT, Settings


def event_figures(doctor_chats: DataFrame, meetings: DataFrame,
                  settings: Settings = DEFAULT) -> DataFrame:
    """One row per ``(side, id)``, where ``side`` is ``doctor`` or ``rep``.

    Doctors have ``last_message_at`` and ``last_meeting_at`` (fixed meetings, from any requester).
    Reps have ``last_request_at`` (open requests), ``fixed_count`` and ``new_count``, over requests
    they made. A busy account shrinks to one row per task before it is shuffled.
    """
    status, none = F.col("status"), F.lit(None).cast("timestamp_ntz")
    chats = doctor_chats.select(F.lit("doctor").alias("side"), F.col("doctor_id").alias("id"),
                                F.col("updated_at").alias("message_at"), none.alias("requested_at"),
                                F.lit(None).cast("string").alias("status"))
    doctor = F.when(status == settings.fixed_status, F.col("doctor_id"))
    rep = F.when(F.col("requester") == settings.rep_requester, F.col("rep_id"))
    sides = F.explode(F.array(F.struct(F.lit("doctor").alias("side"), doctor.alias("id")),
                              F.struct(F.lit("rep").alias("side"), rep.alias("id"))))
    requests = meetings.select(sides.alias("of"), "requested_at", "status").select(
        "of.side", "of.id", none.alias("message_at"), "requested_at", "status")
    of_rep = F.col("side") == "rep"
    opened = of_rep & (status == settings.open_status)
    return chats.unionByName(requests).where(F.col("id").isNotNull()).groupBy("side", "id").agg(
        F.max("message_at").alias("last_message_at"),
        F.max(F.when(~of_rep, F.col("requested_at"))).alias("last_meeting_at"),
        F.max(F.when(opened, F.col("requested_at"))).alias("last_request_at"),
        F.count_if(of_rep & status.isin(*settings.answered_statuses)).alias("fixed_count"),
        F.count_if(opened).alias("new_count"))


def doctor_figures(events: DataFrame) -> DataFrame:
    """``event_figures`` of doctors."""
    return events.where("side = 'doctor'").select(
        F.col("id").alias("doctor_id"), "last_message_at", "last_meeting_at")


def rep_figures(events: DataFrame) -> DataFrame:
    """``event_figures`` of reps."""
    return events.where("side = 'rep'").select(
        F.col("id").alias("rep_id"), "last_request_at", "fixed_count", "new_count")
