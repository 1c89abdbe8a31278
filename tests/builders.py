"""Small input tables built in the tests; every value in them is made up for the tests."""

from __future__ import annotations

import datetime as dt

from outreach.schemas import RAW_SCHEMAS
from outreach.sources.tables import Inputs, canonicalize

T = dt.datetime
D = dt.date


def frame(spark, name, rows=()):
    schema = RAW_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) if isinstance(r, dict) else r
            for r in rows]
    return spark.createDataFrame(full, schema)


def make_inputs(spark, **tables) -> Inputs:
    """Canonical inputs from small row lists (dicts by column name); missing tables are empty."""
    return Inputs(**{name: canonicalize(frame(spark, name, tables.get(name, ())), name)
                     for name in RAW_SCHEMAS})


SHARD = "pr_registration_officeusers_2024.csv"
ASSIGN = "handlingHospital_2024.csv"


def rep(rep_id, source_file=SHARD, **kw):
    return {"rep_id": rep_id, "rep_name": f"Rep {rep_id}", "source_file": source_file, **kw}


def assignment(rep_id, hospital_id, source_file=ASSIGN):
    return {"rep_id": rep_id, "hospital_id": hospital_id, "source_file": source_file,
            "assigned_start_date": T(2024, 1, 1)}


def purchase(rep_id, hospital_id, purchased_at, cancel_reserved=None, cancel_completed=None):
    return {"rep_id": rep_id, "rep_name": f"Rep {rep_id}", "hospital_id": hospital_id,
            "purchased_at": purchased_at, "cancel_reserved_at": cancel_reserved,
            "cancel_completed_at": cancel_completed}


def doctor(row_no, doctor_id, hospital_id, hospital_name="Hospital", doctor_name="Doctor",
           last_access_at=T(2025, 3, 31, 9)):
    return {"row_no": row_no, "doctor_id": doctor_id, "doctor_name": doctor_name,
            "hospital_id": hospital_id, "hospital_name": hospital_name,
            "last_access_at": last_access_at}


def meeting(rep_id, doctor_id, status, requester, requested_at, request_id=1):
    return {"request_id": request_id, "rep_id": rep_id, "doctor_id": doctor_id,
            "status": status, "requester": requester, "requested_at": requested_at}


def rep_chat(row_no, rep_id, updated_at, reader_id=None, unread_count=None):
    return {"row_no": row_no, "message_id": row_no, "rep_id": rep_id,
            "unread_count": unread_count, "reader_id": reader_id, "updated_at": updated_at}
