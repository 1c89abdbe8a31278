"""Declared schemas of the nine raw inputs and the export headers of the outputs.

Raw inputs keep their text exactly as exported; canonicalization (trimmed IDs, nulled tokens)
happens in ``outreach.sources.tables``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "rep_roster": _schema(
        ("rep_id", S), ("created", TS), ("rep_name", S), ("age", L), ("sex", S), ("job_name", S),
        ("company_id", S), ("company_name", S), ("company_type", S), ("source_file", S)),
    "hospital_assignments": _schema(
        ("rep_id", S), ("hospital_id", S), ("assigned_start_date", TS), ("source_file", S)),
    "hospital_directory": _schema(
        ("hospital_id", S), ("prefecture", S), ("assigned_pic_count", L), ("hospital_type", S)),
    "plan_purchases": _schema(
        ("rep_id", S), ("rep_name", S), ("hospital_id", S), ("purchased_at", S),
        ("cancel_reserved_at", S), ("cancel_completed_at", S)),
    "doctor_users": _schema(
        ("row_no", L), ("doctor_id", S), ("doctor_name", S), ("hospital_id", S),
        ("hospital_name", S), ("last_access_at", TS), ("department", S), ("profile_note", S),
        ("last_message_at", TS), ("last_meeting_at", TS)),
    "meeting_requests": _schema(
        ("request_id", L), ("rep_id", S), ("doctor_id", S), ("status", S), ("requester", S),
        ("requested_at", TS)),
    "doctor_chats": _schema(("message_id", L), ("doctor_id", S), ("updated_at", TS)),
    "rep_chats": _schema(
        ("row_no", L), ("message_id", L), ("rep_id", S), ("unread_count", L), ("reader_id", S),
        ("updated_at", TS)),
    "contact_log": _schema(
        ("rep_id", S), ("rep_name", S), ("hospital_id", S), ("stall_reason", S), ("sent_at", S)),
}

# Tables that earlier runs and exports left behind; the daily run itself does not read them.
HISTORY_SCHEMAS: dict[str, T.StructType] = {
    "report_archive": _schema(
        ("row_no", L), ("run_at", TS), ("rep_id", S), ("rep_name", S), ("hospital_id", S),
        ("purchase_date", T.DateType()), ("stall_reason", S), ("pattern", S)),
    "doctor_exports": _schema(
        ("row_no", L), ("exported_at", TS), ("doctor_id", S), ("doctor_name", S),
        ("hospital_id", S), ("hospital_name", S), ("last_access_at", TS)),
}

INPUT_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Columns that hold identifiers: trimmed of Unicode white space, blank becomes null.
ID_COLUMNS: dict[str, tuple[str, ...]] = {
    "rep_roster": ("rep_id", "company_id"),
    "hospital_assignments": ("rep_id", "hospital_id"),
    "hospital_directory": ("hospital_id",),
    "plan_purchases": ("rep_id", "hospital_id"),
    "doctor_users": ("doctor_id", "hospital_id"),
    "meeting_requests": ("rep_id", "doctor_id"),
    "doctor_chats": ("doctor_id",),
    "rep_chats": ("rep_id",),
    "contact_log": ("rep_id", "hospital_id"),
}

# Code columns: trimmed, blank becomes null, case kept.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "meeting_requests": ("status", "requester"),
}

# Source-system headers of the CSV exports (source header -> canonical name).
SOURCE_HEADERS: dict[str, dict[str, str]] = {
    "rep_roster": {
        "officeUserId": "rep_id", "created": "created", "userName": "rep_name", "age": "age",
        "sex": "sex", "jobName": "job_name", "officeId": "company_id",
        "officeName": "company_name", "officeType": "company_type"},
    "hospital_assignments": {
        "officeuserid": "rep_id", "officeid": "hospital_id", "start": "assigned_start_date"},
    "plan_purchases": {
        "ユーザーID": "rep_id", "氏名": "rep_name", "ライト購入施設ID": "hospital_id",
        "購入時刻": "purchased_at", "解除予約日": "cancel_reserved_at",
        "解除完了日": "cancel_completed_at"},
    "hospital_directory": {
        "officeId": "hospital_id", "都道府県": "prefecture", "全担当者数": "assigned_pic_count",
        "hospital_type": "hospital_type"},
    "doctor_users": {
        "オフィスユーザーID": "doctor_id", "ユーザー名": "doctor_name", "企業ID": "hospital_id",
        "事業所名": "hospital_name", "最終利用時刻": "last_access_at", "department": "department",
        "profile_note": "profile_note", "Updated Date": "last_message_at",
        "面会リクエスト日": "last_meeting_at"},
    "meeting_requests": {
        "request_id": "request_id", "Mr Office User ID": "rep_id", "Dr Office User ID": "doctor_id",
        "面会ステータス": "status", "リクエスト元": "requester", "リクエスト日時 Date": "requested_at"},
    "doctor_chats": {
        "message_id": "message_id", "送信者ID": "doctor_id", "Updated Date": "updated_at"},
    "rep_chats": {
        "message_id": "message_id", "送信者ID": "rep_id", "未読のメッセージ数": "unread_count",
        "既読者ID": "reader_id", "Updated Date": "updated_at"},
    "contact_log": {
        "officeuserid": "rep_id", "mr_name": "rep_name", "officeid": "hospital_id",
        "S判定条件": "stall_reason", "送信日時": "sent_at"},
}

# Inputs exported as one file, by its name; the others come as yearly shards.
EXPORT_FILES: dict[str, str] = {
    "hospital_directory": "hp_master_df.csv", "plan_purchases": "liteplan_payment.csv",
    "doctor_users": "Dr_active_user.csv", "meeting_requests": "dr_menkai_status.csv",
    "doctor_chats": "dr_chat_status.csv", "rep_chats": "mr_chat_status.csv",
    "contact_log": "Log.csv",
}

# Export names of the purchase label table (canonical -> export header).
PURCHASE_EXPORT_NAMES: dict[str, str] = {
    "rep_id": "officeuserid", "rep_name": "mr_name", "hospital_id": "officeid",
    "purchased_at": "purchase_date",
}

# The contact log's time column and the normalized name of its ID column.
CONTACT_LOG_TIME_HEADER = "送信日時"
CONTACT_LOG_ID_HEADER = "officeuserid"

REPORT_COLUMNS: tuple[str, ...] = (
    "rep_id", "rep_name", "hospital_id", "purchase_date", "last_request_at", "fixed_count",
    "new_count", "unread_count", "reader_id", "last_chat_at", "stall_reason", "pattern",
    "suggested_names", "suggested_ids",
)

# Headers the downstream sheets expect on the text exports (output column -> export header).
REPORT_EXPORT_HEADERS: dict[str, str] = {
    "rep_id": "officeuserid", "rep_name": "mr_name", "hospital_id": "officeid",
    "purchase_date": "purchase_date", "last_request_at": "Request meeting time",
    "fixed_count": "menkai_fixed_count", "new_count": "menkai_new_count",
    "unread_count": "Unread message", "reader_id": "reader_id", "last_chat_at": "Updated Date",
    "stall_reason": "S判定条件", "pattern": "Pattern", "suggested_names": "suggest_hospital_name",
    "suggested_ids": "suggest_hospital_officeid",
}
DOCTOR_EXPORT_HEADERS: dict[str, str] = {
    "doctor_id": "officeUserId", "doctor_name": "name", "hospital_id": "officeId",
    "hospital_name": "hospitalName", "last_access_at": "last_access_date",
    "last_message_at": "last_message_date", "last_meeting_at": "last_meeting_date",
}
CASE2_EXPORT_HEADERS: dict[str, str] = {
    "rep_id": "MrOfficeUserId", "hospital_id": "officeId", "doctor_id": "dr_officeUserId",
    "hospital_name": "officeName",
}
