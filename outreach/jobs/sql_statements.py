"""Independent SQL statements of the chain's results, for DuckDB over the raw input tables.

Each constant is one self-contained query over views named after the nine inputs
(``rep_roster``, ``hospital_assignments``, …) for the default settings. The tests run them in
DuckDB and compare bags of rows with the Spark jobs; they are a second, declarative reading of
the same rules, not part of the run.
"""

from __future__ import annotations

import datetime as dt

from outreach.functions.text import CSV_NULL_TOKENS, WHITE_SPACE
from outreach.rules import DEFAULT

AS_OF = DEFAULT.as_of
_MONTH_AGO = dt.date(2025, 3, 1)  # one calendar month before the default as_of

_WS = "'" + WHITE_SPACE + "'"
_TOKENS = "(" + ", ".join("'" + t + "'" for t in CSV_NULL_TOKENS) + ")"


def _id(c: str) -> str:
    return f"nullif(trim({c}, {_WS}), '')"


def _code(c: str) -> str:
    return f"CASE WHEN trim({c}, {_WS}) IN {_TOKENS} THEN NULL ELSE trim({c}, {_WS}) END"


def _age(c: str) -> str:
    return f"date_diff('day', CAST({c} AS DATE), DATE '{AS_OF}')"


_DASH = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
         r"(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?"
         r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$")


def _mixed_ts(c: str) -> str:
    t = f"trim({c}, {_WS})"
    d = f"replace({t}, '/', '-')"

    def g(i: int) -> str:
        return f"regexp_extract({d}, '{_DASH}', {i})"

    def two(x: str) -> str:
        return f"lpad(CASE WHEN {x} = '' THEN '00' ELSE {x} END, 2, '0')"

    canon = (f"{g(1)} || '-' || {two(g(2))} || '-' || {two(g(3))} || ' ' || {two(g(4))} || ':' "
             f"|| {two(g(5))} || ':' || {two(g(6))} || {g(7)}")
    slash = _DASH.replace("-([0-9]{1,2})-", "/([0-9]{1,2})/")
    ok = f"(regexp_full_match({t}, '{_DASH}') OR regexp_full_match({t}, '{slash}'))"
    return f"CASE WHEN {ok} THEN TRY_CAST({canon} AS TIMESTAMP) END"


_STRICT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"

CHAIN_CTES = f"""
roster AS (
  SELECT {_id('rep_id')} AS rep_id, created, rep_name, age, sex, job_name,
         {_id('company_id')} AS company_id, company_name, company_type
  FROM rep_roster
  WHERE regexp_full_match(source_file, 'pr_registration_officeusers_[0-9]{{4}}\\.csv')),
assign AS (
  SELECT {_id('rep_id')} AS rep_id, {_id('hospital_id')} AS hospital_id, assigned_start_date
  FROM hospital_assignments
  WHERE regexp_full_match(source_file, 'handlingHospital_[0-9]{{4}}\\.csv')),
directory AS (
  SELECT {_id('hospital_id')} AS hospital_id, prefecture, assigned_pic_count
  FROM hospital_directory),
master AS (
  SELECT r.*, c.assigned_hospital_count
  FROM roster r
  JOIN (SELECT rep_id, count(DISTINCT hospital_id) AS assigned_hospital_count
        FROM assign WHERE rep_id IS NOT NULL GROUP BY rep_id) c ON r.rep_id = c.rep_id),
coverage AS (
  SELECT a.rep_id, a.hospital_id, a.assigned_start_date, d.prefecture, d.assigned_pic_count
  FROM assign a LEFT JOIN directory d ON a.hospital_id = d.hospital_id),
purch AS (
  SELECT {_id('rep_id')} AS rep_id, rep_name, {_id('hospital_id')} AS hospital_id,
         CASE WHEN regexp_full_match(trim(purchased_at, {_WS}), '{_STRICT}')
              THEN TRY_CAST(trim(purchased_at, {_WS}) AS TIMESTAMP) END AS purchased_at
  FROM plan_purchases
  WHERE NOT (cancel_reserved_at IS NOT NULL AND cancel_reserved_at NOT IN {_TOKENS}
             AND cancel_completed_at IS NOT NULL AND cancel_completed_at NOT IN {_TOKENS})),
labels AS (
  SELECT rep_id, rep_name, hospital_id, purchased_at,
         coalesce(purchased_at BETWEEN TIMESTAMP '{_MONTH_AGO} 00:00:00'
                                   AND TIMESTAMP '{AS_OF} 00:00:00', false) AS is_recent_purchase,
         CASE WHEN rep_id IS NOT NULL THEN count(*) OVER (PARTITION BY rep_id) END
           AS contract_count
  FROM purch),
buyers AS (
  SELECT l.rep_id, l.rep_name, l.hospital_id, CAST(l.purchased_at AS DATE) AS purchase_date,
         l.is_recent_purchase, l.contract_count, m.assigned_hospital_count
  FROM labels l JOIN master m ON l.rep_id = m.rep_id
  WHERE l.is_recent_purchase AND l.contract_count = 1 AND m.assigned_hospital_count >= 2
    AND {_age('l.purchased_at')} <= 15),
meet AS (
  SELECT request_id, {_id('rep_id')} AS rep_id, {_id('doctor_id')} AS doctor_id,
         {_id('status')} AS status, {_id('requester')} AS requester, requested_at
  FROM meeting_requests),
meet_fig AS (
  SELECT rep_id, max(CASE WHEN status = 'NEW' THEN requested_at END) AS last_request_at,
         count(*) FILTER (WHERE status IN ('FIXED', 'CANCELED')) AS fixed_count,
         count(*) FILTER (WHERE status = 'NEW') AS new_count
  FROM meet WHERE requester = 'MR' AND rep_id IS NOT NULL GROUP BY rep_id),
chat AS (
  SELECT row_no, {_id('rep_id')} AS rep_id, unread_count, reader_id, updated_at FROM rep_chats),
readers AS (
  SELECT rep_id, reader_id FROM (
    SELECT rep_id, reader_id, row_number() OVER (PARTITION BY rep_id ORDER BY row_no DESC) AS k
    FROM chat WHERE rep_id IS NOT NULL AND reader_id IS NOT NULL
      AND reader_id NOT IN {_TOKENS}) WHERE k = 1),
chat_fig AS (
  SELECT c.rep_id, CAST(coalesce(sum(c.unread_count), 0) AS BIGINT) AS unread_count,
         max(c.updated_at) AS last_chat_at
  FROM chat c WHERE c.rep_id IS NOT NULL GROUP BY c.rep_id),
engagement AS (
  SELECT b.*, mf.last_request_at, coalesce(mf.fixed_count, 0) AS fixed_count,
         coalesce(mf.new_count, 0) AS new_count, cf.unread_count, rd.reader_id,
         cf.last_chat_at
  FROM buyers b LEFT JOIN meet_fig mf ON b.rep_id = mf.rep_id
  LEFT JOIN chat_fig cf ON b.rep_id = cf.rep_id
  LEFT JOIN readers rd ON b.rep_id = rd.rep_id),
flags AS (
  SELECT *,
         coalesce({_age('last_chat_at')} >= 5
                  AND (reader_id IS NULL OR trim(reader_id, {_WS}) = ''), false) AS chat_stall,
         coalesce({_age('last_request_at')} >= 5, false) AS meeting_stall
  FROM engagement),
stalled AS (
  SELECT rep_id, rep_name, hospital_id, purchase_date, is_recent_purchase, contract_count,
         assigned_hospital_count, last_request_at, fixed_count, new_count, unread_count,
         reader_id, last_chat_at,
         CASE WHEN chat_stall AND meeting_stall THEN 'メッセージ・面会'
              WHEN chat_stall THEN 'メッセージ' ELSE '面会' END AS stall_reason
  FROM flags WHERE chat_stall OR meeting_stall),
log_ts AS (
  SELECT {_id('rep_id')} AS rep_id, {_mixed_ts('sent_at')} AS sent_ts FROM contact_log),
contacts AS (
  SELECT DISTINCT rep_id FROM log_ts
  WHERE rep_id IS NOT NULL AND {_age('sent_ts')} BETWEEN 0 AND 30),
targets AS (
  SELECT rep_id, rep_name, hospital_id, purchase_date, last_request_at, fixed_count, new_count,
         unread_count, reader_id, last_chat_at, stall_reason
  FROM stalled WHERE rep_id NOT IN (SELECT rep_id FROM contacts)),
docs AS (
  SELECT row_no, {_id('doctor_id')} AS doctor_id, doctor_name, {_id('hospital_id')} AS hospital_id,
         hospital_name, last_access_at, department, profile_note
  FROM doctor_users),
doc_msg AS (
  SELECT {_id('doctor_id')} AS doctor_id, max(updated_at) AS t FROM doctor_chats GROUP BY 1),
doc_meet AS (
  SELECT doctor_id, max(requested_at) AS t FROM meet
  WHERE status = 'FIXED' AND doctor_id IS NOT NULL GROUP BY 1),
enriched AS (
  SELECT d.*, m.t AS last_message_at, f.t AS last_meeting_at
  FROM docs d LEFT JOIN doc_msg m ON d.doctor_id = m.doctor_id
  LEFT JOIN doc_meet f ON d.doctor_id = f.doctor_id),
active AS (
  SELECT * FROM enriched
  WHERE {_age('last_access_at')} <= 7
    AND (last_message_at IS NOT NULL OR last_meeting_at IS NOT NULL)
    AND NOT coalesce(contains(hospital_name, 'Dr.NEXA') OR contains(hospital_name, 'テスト'), false)
    AND NOT coalesce(contains(lower(doctor_name), 'test'), false)),
case1 AS (
  SELECT * FROM active WHERE hospital_id IN (SELECT hospital_id FROM targets)),
names AS (
  SELECT hospital_id, hospital_name FROM (
    SELECT hospital_id, hospital_name,
           row_number() OVER (PARTITION BY hospital_id ORDER BY row_no) AS k FROM enriched)
  WHERE k = 1),
case2 AS (
  SELECT c.rep_id, c.hospital_id, c.assigned_start_date, c.prefecture, c.assigned_pic_count,
         e.doctor_id, n.hospital_name
  FROM coverage c JOIN enriched e ON c.hospital_id = e.hospital_id
  LEFT JOIN names n ON c.hospital_id = n.hospital_id
  WHERE c.rep_id IN (SELECT rep_id FROM targets)
    AND NOT EXISTS (SELECT 1 FROM targets t
                    WHERE t.rep_id = c.rep_id AND t.hospital_id = c.hospital_id)),
patterned AS (
  SELECT t.rep_id, t.rep_name, t.hospital_id, t.purchase_date, t.last_request_at,
         t.fixed_count, t.new_count, t.unread_count, t.reader_id, t.last_chat_at,
         t.stall_reason,
         CASE WHEN i1 AND i2 THEN 'Pattern Sα-3' WHEN i1 THEN 'Pattern Sα-1'
              WHEN i2 THEN 'Pattern Sα-2' ELSE 'Pattern 0' END AS pattern
  FROM (SELECT t.*,
               coalesce(t.hospital_id IN (SELECT hospital_id FROM case1
                                          WHERE hospital_id IS NOT NULL), false) AS i1,
               coalesce(t.rep_id IN (SELECT rep_id FROM case2), false) AS i2
        FROM targets t) t),
candidates AS (
  SELECT rep_id, hospital_id, hospital_name, count(*) AS doctor_rows FROM case2
  WHERE hospital_name IS NOT NULL GROUP BY rep_id, hospital_id, hospital_name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rep_id
                               ORDER BY doctor_rows DESC, hospital_id, hospital_name) AS r
  FROM candidates),
lists AS (
  SELECT rep_id, string_agg(hospital_name, ', ' ORDER BY r) AS names,
         string_agg(hospital_id, ', ' ORDER BY r) AS ids
  FROM ranked WHERE r <= 3 GROUP BY rep_id),
report AS (
  SELECT p.rep_id, p.rep_name, p.hospital_id, p.purchase_date, p.last_request_at,
         p.fixed_count, p.new_count, p.unread_count, p.reader_id, p.last_chat_at,
         p.stall_reason, p.pattern,
         CASE WHEN p.pattern IN ('Pattern Sα-2', 'Pattern Sα-3')
              THEN coalesce(l.names, '') ELSE '' END AS suggested_names,
         CASE WHEN p.pattern IN ('Pattern Sα-2', 'Pattern Sα-3')
              THEN coalesce(l.ids, '') ELSE '' END AS suggested_ids
  FROM patterned p LEFT JOIN lists l ON p.rep_id = l.rep_id)
"""


def _chain(select: str) -> str:
    return "WITH " + CHAIN_CTES.strip() + "\n" + select.strip() + "\n"


REP_MASTER_SQL = _chain("SELECT * FROM master")
SUPPRESSION_AUDIT_SQL = _chain(f"""
SELECT s.rep_id, s.rep_name, s.hospital_id, s.stall_reason, l.t AS last_contact_at,
       {_age('l.t')} AS days_since_contact, coalesce({_age('l.t')} <= 30, false) AS suppressed
FROM stalled s
LEFT JOIN (SELECT rep_id, max(sent_ts) AS t FROM log_ts
           WHERE rep_id IS NOT NULL AND {_age('sent_ts')} >= 0 GROUP BY rep_id) l
  ON s.rep_id = l.rep_id""")
HOSPITAL_COVERAGE_SQL = _chain("SELECT * FROM coverage")
PURCHASE_LABELS_SQL = _chain("SELECT * FROM labels")
DOCTOR_ACTIVITY_SQL = _chain("SELECT * FROM meet WHERE status = 'FIXED'")
DOCTOR_ENRICHMENT_SQL = _chain("SELECT * FROM enriched")
NEW_BUYERS_SQL = _chain("SELECT * FROM buyers")
REP_ENGAGEMENT_SQL = _chain("SELECT * FROM engagement")
STALLED_REPS_SQL = _chain("SELECT * FROM stalled")
RECENT_CONTACTS_SQL = _chain("SELECT * FROM contacts")
TARGET_LIST_SQL = _chain("SELECT * FROM targets")
ACTIVE_DOCTORS_SQL = _chain("SELECT * FROM active")
PURCHASED_HOSPITAL_DOCTORS_SQL = _chain("SELECT * FROM case1")
OTHER_HOSPITAL_DOCTORS_SQL = _chain("SELECT * FROM case2")
OPPORTUNITY_PATTERN_SQL = _chain("SELECT * FROM patterned")
HOSPITAL_SUGGESTIONS_SQL = _chain("SELECT * FROM report")
MULTI_KEY_COUNT_SQL = _chain("SELECT * FROM candidates")
HOSPITAL_OPPORTUNITY_SUMMARY_SQL = _chain("""
SELECT r.hospital_id, n.hospital_name, r.target_reps,
       (SELECT count(*) FROM enriched e WHERE e.hospital_id = r.hospital_id) AS doctor_rows,
       (SELECT count(*) FROM active a WHERE a.hospital_id = r.hospital_id) AS active_doctor_rows
FROM (SELECT c.hospital_id, count(DISTINCT c.rep_id) AS target_reps
      FROM coverage c
      WHERE c.hospital_id IS NOT NULL AND c.rep_id IN (SELECT rep_id FROM targets)
        AND NOT EXISTS (SELECT 1 FROM targets t
                        WHERE t.rep_id = c.rep_id AND t.hospital_id = c.hospital_id)
      GROUP BY c.hospital_id) r
LEFT JOIN names n ON r.hospital_id = n.hospital_id""")
VALUE_DISTRIBUTION_SQL = _chain(
    "SELECT pattern, count(*) AS target_count FROM patterned GROUP BY pattern")
STALL_REASON_BREAKDOWN_SQL = _chain(
    "SELECT stall_reason, pattern, count(*) AS target_count FROM patterned "
    "GROUP BY stall_reason, pattern")
REQUIRED_LOOKUP_SQL = _chain(
    "SELECT l.*, m.assigned_hospital_count FROM labels l JOIN master m ON l.rep_id = m.rep_id")
THRESHOLD_FILTER_SQL = _chain(
    "SELECT * FROM labels WHERE is_recent_purchase AND contract_count = 1")
FLAG_CLASSIFIER_SQL = _chain("""
SELECT rep_id, hospital_id, i1 AS in_case1, i2 AS in_case2,
       CASE WHEN i1 AND i2 THEN 'Pattern Sα-3' WHEN i1 THEN 'Pattern Sα-1'
            WHEN i2 THEN 'Pattern Sα-2' ELSE 'Pattern 0' END AS pattern
FROM (SELECT t.rep_id, t.hospital_id,
             coalesce(t.hospital_id IN (SELECT hospital_id FROM case1
                                        WHERE hospital_id IS NOT NULL), false) AS i1,
             coalesce(t.rep_id IN (SELECT rep_id FROM case2), false) AS i2
      FROM targets t)""")
REASON_LABELS_SQL = _chain("""
SELECT rep_id, hospital_id, chat_stall, meeting_stall,
       CASE WHEN chat_stall AND meeting_stall THEN 'メッセージ・面会'
            WHEN chat_stall THEN 'メッセージ' WHEN meeting_stall THEN '面会' ELSE '' END
         AS stall_reason
FROM flags""")
MULTI_KEY_SORT_SQL = _chain("""
SELECT *, row_number() OVER (ORDER BY rep_id, doctor_rows DESC, hospital_id, hospital_name)
         AS sort_rank
FROM candidates""")
FUNNEL_METRICS_SQL = _chain("""
SELECT (SELECT count(*) FROM buyers) AS new_buyer_rows,
       (SELECT count(*) FROM flags WHERE chat_stall) AS chat_stall_rows,
       (SELECT count(*) FROM flags WHERE meeting_stall) AS meeting_stall_rows,
       (SELECT count(*) FROM stalled) AS stalled_rows,
       (SELECT count(*) FROM stalled) - (SELECT count(*) FROM targets) AS suppressed_rows,
       (SELECT count(*) FROM targets) AS target_rows,
       (SELECT count(DISTINCT rep_id) FROM targets) AS target_reps,
       (SELECT count(*) FROM case1) AS case1_rows,
       (SELECT count(DISTINCT hospital_id) FROM case1) AS case1_hospitals,
       (SELECT count(*) FROM case2) AS case2_rows,
       (SELECT count(DISTINCT rep_id) FROM case2) AS case2_reps,
       (SELECT count(DISTINCT hospital_id) FROM case2) AS case2_hospitals,
       (SELECT count(*) FROM case2 WHERE hospital_name IS NOT NULL) AS case2_named_rows""")

# --- runs and sinks ------------------------------------------------------------------------

MASTER_REFRESH_SQL = _chain("""
SELECT 'rep_master' AS table_name, count(*) AS row_count FROM master
UNION ALL SELECT 'hospital_coverage', count(*) FROM coverage
UNION ALL SELECT 'purchase_labels', count(*) FROM labels""")
DOCTOR_MEETING_WRITEBACK_SQL = _chain("""
SELECT u.row_no, u.doctor_id, u.doctor_name, u.hospital_id, u.hospital_name, u.last_access_at,
       u.department, u.profile_note, u.last_message_at, f.t AS last_meeting_at
FROM doctor_users u LEFT JOIN doc_meet f ON """ + _id("u.doctor_id") + " = f.doctor_id")
COLUMN_WRITEBACK_SQL = _chain("""
SELECT u.row_no, u.doctor_id, u.doctor_name, u.hospital_id, u.hospital_name, u.last_access_at,
       u.department, u.profile_note,
       CASE WHEN m.doctor_id IS NOT NULL THEN m.t ELSE u.last_message_at END AS last_message_at,
       u.last_meeting_at
FROM doctor_users u LEFT JOIN (SELECT * FROM doc_msg WHERE doctor_id IS NOT NULL) m
  ON """ + _id("u.doctor_id") + " = m.doctor_id")

# --- single operators over whole tables ----------------------------------------------------

COUNT_DISTINCT_BY_KEY_SQL = f"""
SELECT {_id('rep_id')} AS rep_id, count(DISTINCT {_id('hospital_id')}) AS hospital_count
FROM hospital_assignments WHERE {_id('rep_id')} IS NOT NULL GROUP BY 1"""
MAX_BY_KEY_SQL = f"""
SELECT {_id('doctor_id')} AS doctor_id, max(updated_at) AS last_chat_at
FROM doctor_chats WHERE {_id('doctor_id')} IS NOT NULL GROUP BY 1"""
CONDITIONAL_COUNTS_SQL = f"""
SELECT rep_id, count(*) FILTER (WHERE status = 'NEW') AS new_count,
       count(*) FILTER (WHERE status = 'FIXED') AS fixed_count,
       count(*) FILTER (WHERE status = 'CANCELED') AS canceled_count,
       count(*) FILTER (WHERE status IS NOT NULL
                          AND status NOT IN ('NEW', 'FIXED', 'CANCELED')) AS other_count,
       count(*) FILTER (WHERE status IS NULL) AS null_status_count
FROM (SELECT {_id('rep_id')} AS rep_id, {_id('status')} AS status FROM meeting_requests)
WHERE rep_id IS NOT NULL GROUP BY rep_id"""
SUM_BY_KEY_SQL = _chain("""
SELECT rep_id, unread_count AS unread_total FROM chat_fig""")
LAST_NON_NULL_BY_KEY_SQL = _chain("""
SELECT c.rep_id, r.reader_id AS last_reader
FROM (SELECT DISTINCT rep_id FROM chat WHERE rep_id IS NOT NULL) c
LEFT JOIN readers r ON c.rep_id = r.rep_id""")
DISTINCT_KEYS_SQL = f"""
SELECT DISTINCT {_id('rep_id')} AS rep_id, {_id('hospital_id')} AS hospital_id
FROM plan_purchases WHERE {_id('rep_id')} IS NOT NULL AND {_id('hospital_id')} IS NOT NULL"""
ORDERED_STRING_AGG_SQL = _chain("""
SELECT rep_id, string_agg(hospital_id, ', ' ORDER BY r) AS top_hospital_ids,
       string_agg(prefecture, ', ' ORDER BY r) AS top_prefectures
FROM (SELECT rep_id, hospital_id, prefecture,
             row_number() OVER (PARTITION BY rep_id ORDER BY n DESC, hospital_id) AS r
      FROM (SELECT rep_id, hospital_id, count(*) AS n, coalesce(min(prefecture), '') AS prefecture
            FROM coverage WHERE rep_id IS NOT NULL AND hospital_id IS NOT NULL
            GROUP BY rep_id, hospital_id))
WHERE r <= 3 GROUP BY rep_id""")
LEFT_LOOKUP_SQL = _chain("""
SELECT m.request_id, m.doctor_id, d.hospital_id, d.hospital_name
FROM meet m LEFT JOIN docs d ON m.doctor_id = d.doctor_id""")
INNER_FANOUT_JOIN_SQL = _chain("""
SELECT c.rep_id, c.hospital_id, e.doctor_id, e.row_no
FROM coverage c JOIN enriched e ON c.hospital_id = e.hospital_id""")
SEMI_JOIN_SQL = f"""
SELECT * FROM doctor_chats c
WHERE EXISTS (SELECT 1 FROM doctor_users u WHERE {_id('u.doctor_id')} = {_id('c.doctor_id')})"""
ANTI_JOIN_SQL = f"""
SELECT * FROM rep_chats c
WHERE NOT EXISTS (SELECT 1 FROM rep_roster r WHERE {_id('r.rep_id')} = {_id('c.rep_id')})"""
ANTI_JOIN_COMPOSITE_SQL = _chain("""
SELECT * FROM coverage c
WHERE NOT EXISTS (SELECT 1 FROM labels l
                  WHERE l.rep_id = c.rep_id AND l.hospital_id = c.hospital_id)""")
EXISTENCE_FLAG_JOIN_SQL = f"""
SELECT {_id('h.hospital_id')} AS hospital_id,
       EXISTS (SELECT 1 FROM doctor_users d
               WHERE {_id('d.hospital_id')} = {_id('h.hospital_id')}) AS has_doctors
FROM hospital_directory h"""
OUTER_ALIGN_COUNTS_SQL = _chain("""
SELECT rep_id, fixed_count, new_count FROM meet_fig WHERE fixed_count + new_count > 0""")
LATEST_PER_KEY_JOIN_SQL = _chain("""
SELECT d.row_no, d.doctor_id, m.t AS last_chat_at
FROM docs d LEFT JOIN doc_msg m ON d.doctor_id = m.doctor_id""")
PARTITION_COUNT_SQL = f"""
SELECT {_id('rep_id')} AS rep_id, {_id('hospital_id')} AS hospital_id, purchased_at,
       CASE WHEN {_id('rep_id')} IS NOT NULL
            THEN count(*) OVER (PARTITION BY {_id('rep_id')}) END AS rep_purchase_rows
FROM plan_purchases"""
DEDUPE_KEEP_FIRST_SQL = _chain("""
SELECT hospital_id, hospital_name, row_no FROM (
  SELECT hospital_id, hospital_name, row_no,
         row_number() OVER (PARTITION BY hospital_id ORDER BY row_no) AS k FROM docs)
WHERE k = 1""")
TOP_K_PER_GROUP_SQL = _chain("""
SELECT rep_id, row_no, updated_at, chat_rank FROM (
  SELECT rep_id, row_no, updated_at,
         row_number() OVER (PARTITION BY rep_id
                            ORDER BY updated_at DESC NULLS LAST, row_no DESC) AS chat_rank
  FROM chat WHERE rep_id IS NOT NULL)
WHERE chat_rank <= 3""")
UNION_BY_NAME_SQL = """
SELECT 'doctor' AS sender_kind, message_id, doctor_id AS sender_id, updated_at,
       CAST(NULL AS BIGINT) AS unread_count, CAST(NULL AS VARCHAR) AS reader_id,
       CAST(NULL AS BIGINT) AS row_no
FROM doctor_chats
UNION ALL
SELECT 'rep', message_id, rep_id, updated_at, unread_count, reader_id, row_no FROM rep_chats"""
SELECT_RENAME_SQL = """
SELECT rep_id AS officeuserid, rep_name AS mr_name, hospital_id AS officeid,
       purchased_at AS purchase_date
FROM plan_purchases"""
DROP_IF_PRESENT_SQL = """
SELECT row_no, doctor_id, doctor_name, hospital_id, hospital_name, last_access_at, department,
       profile_note
FROM doctor_users"""
MOVE_COLUMN_LAST_SQL = """
SELECT row_no, message_id, rep_id, unread_count, updated_at, reader_id FROM rep_chats"""
MASKED_ASSIGN_SQL = f"""
SELECT rep_id, hospital_id, purchased_ts,
       CASE WHEN purchased_ts IS NULL THEN '' ELSE rep_id || '_' || hospital_id END
         AS purchase_key
FROM (SELECT {_id('rep_id')} AS rep_id, {_id('hospital_id')} AS hospital_id,
             CASE WHEN regexp_full_match(trim(purchased_at, {_WS}), '{_STRICT}')
                  THEN TRY_CAST(trim(purchased_at, {_WS}) AS TIMESTAMP) END AS purchased_ts
      FROM plan_purchases)"""
STATUS_FILTER_SQL = f"""
SELECT * FROM meeting_requests WHERE trim(status, {_WS}) IN ('FIXED', 'CANCELED')"""
NULL_FILTER_SQL = """
SELECT * FROM doctor_users WHERE last_message_at IS NOT NULL OR last_meeting_at IS NOT NULL"""
CALENDAR_WINDOW_FLAG_SQL = f"""
SELECT row_no, coalesce(last_access_at BETWEEN TIMESTAMP '{_MONTH_AGO} 00:00:00'
                                           AND TIMESTAMP '{AS_OF} 00:00:00', false) AS in_window
FROM doctor_users"""
AGE_FILTER_SQL = f"""
SELECT * FROM meeting_requests WHERE {_age('requested_at')} BETWEEN 5 AND 30"""
REGEX_EXCLUDE_SQL = """
SELECT * FROM doctor_users WHERE NOT coalesce(contains(lower(doctor_name), 'test'), false)"""
BLANK_PREDICATE_SQL = f"""
SELECT row_no, coalesce(trim(reader_id, {_WS}) = '', true) AS reader_blank FROM rep_chats"""
ANY_RULE_FILTER_SQL = f"""
SELECT * FROM (
  SELECT row_no, coalesce(unread_count >= 5, false) AS rule_unread,
         coalesce(trim(reader_id, {_WS}) = '', true) AS rule_blank,
         coalesce({_age('updated_at')} >= 30, false) AS rule_old
  FROM rep_chats)
WHERE rule_unread OR rule_blank OR rule_old"""
NORMALIZE_ID_SQL = f"""
SELECT raw_id, {_id('raw_id')} AS norm_id
FROM (SELECT DISTINCT rep_id AS raw_id FROM rep_chats)"""
COMPOSITE_KEY_SQL = f"""
SELECT {_id('rep_id')} AS rep_id, {_id('hospital_id')} AS hospital_id,
       {_id('rep_id')} || '_' || {_id('hospital_id')} AS purchase_key
FROM plan_purchases"""
PARSE_TIMESTAMP_SQL = f"""
SELECT raw, CASE WHEN regexp_full_match(trim(raw, {_WS}), '{_STRICT}')
                 THEN TRY_CAST(trim(raw, {_WS}) AS TIMESTAMP) END AS parsed
FROM (SELECT DISTINCT purchased_at AS raw FROM plan_purchases)"""
PARSE_MIXED_TIMESTAMP_SQL = f"""
SELECT raw, {_mixed_ts('raw')} AS parsed FROM (SELECT DISTINCT sent_at AS raw FROM contact_log)"""
TRUNCATE_TO_DAY_SQL = """
SELECT row_no, CAST(updated_at AS DATE) AS chat_date FROM rep_chats"""
CALENDAR_OFFSET_SQL = """
SELECT day, CAST(day - INTERVAL 1 MONTH AS DATE) AS month_before,
       CAST(day - INTERVAL 7 DAY AS DATE) AS week_before
FROM (SELECT DISTINCT CAST(last_access_at AS DATE) AS day FROM doctor_users
      WHERE last_access_at IS NOT NULL)"""
AGE_IN_DAYS_SQL = f"""
SELECT request_id, {_age('requested_at')} AS age_days FROM meeting_requests"""
FILL_AND_CAST_SQL = """
SELECT row_no, coalesce(unread_count, 0) AS unread_count, coalesce(reader_id, '') AS reader_id
FROM rep_chats"""


def _render(c: str, kind: str) -> str:
    fmt = {"ts": f"strftime({c}, '%Y-%m-%d %H:%M:%S')", "date": f"strftime({c}, '%Y-%m-%d')",
           "bool": f"CASE WHEN {c} THEN 'True' ELSE 'False' END",
           "num": f"CAST({c} AS VARCHAR)", "text": c}[kind]
    return f"coalesce({fmt}, '') AS {c}"


RENDER_AS_TEXT_SQL = _chain("SELECT " + ", ".join(_render(c, k) for c, k in (
    ("rep_id", "text"), ("rep_name", "text"), ("hospital_id", "text"), ("purchase_date", "date"),
    ("is_recent_purchase", "bool"), ("contract_count", "num"),
    ("assigned_hospital_count", "num"), ("last_request_at", "ts"), ("fixed_count", "num"),
    ("new_count", "num"), ("unread_count", "num"), ("reader_id", "text"),
    ("last_chat_at", "ts"))) + " FROM engagement")


def _null_token(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}"


REPORT_EXPORT_SQL = _chain("SELECT " + ", ".join(_render(c, k) for c, k in (
    ("rep_id", "text"), ("rep_name", "text"), ("hospital_id", "text"), ("purchase_date", "date"),
    ("last_request_at", "ts"), ("fixed_count", "num"), ("new_count", "num"),
    ("unread_count", "num"), ("reader_id", "text"), ("last_chat_at", "ts"),
    ("stall_reason", "text"), ("pattern", "text"), ("suggested_names", "text"),
    ("suggested_ids", "text"))) + " FROM report")

NULL_TOKEN_NORMALIZE_SQL = "SELECT " + ", ".join(_null_token(c) for c in (
    "rep_id", "rep_name", "hospital_id", "purchased_at", "cancel_reserved_at",
    "cancel_completed_at")) + " FROM plan_purchases"
INGEST_TYPED_SQL = f"""
SELECT request_id, {_code('rep_id')} AS rep_id, {_code('doctor_id')} AS doctor_id,
       {_code('status')} AS status, {_code('requester')} AS requester, requested_at
FROM meeting_requests"""

# --- state streams (their final state equals these batch results) ---------------------------

REP_CHAT_STATE_SQL = _chain("""
SELECT f.rep_id, f.unread_count AS unread_total, r.reader_id AS last_reader, f.last_chat_at
FROM chat_fig f LEFT JOIN readers r ON f.rep_id = r.rep_id""")
DOCTOR_CONTACT_STATE_SQL = _chain("""
SELECT k.doctor_id, m.t AS last_message_at, f.t AS last_meeting_at
FROM (SELECT doctor_id FROM doc_msg UNION SELECT doctor_id FROM meet) k
LEFT JOIN doc_msg m ON k.doctor_id = m.doctor_id
LEFT JOIN doc_meet f ON k.doctor_id = f.doctor_id
WHERE k.doctor_id IS NOT NULL""")

# --- around the run ------------------------------------------------------------------------

_CONTACT_DAYS = f"""contact_days AS (
  SELECT DISTINCT rep_id, CAST(sent_ts AS DATE) AS contacted_on FROM log_ts
  WHERE rep_id IS NOT NULL AND CAST(sent_ts AS DATE) <= DATE '{AS_OF}')"""

REP_OUTREACH_HISTORY_SQL = _chain(f""", {_CONTACT_DAYS},
runs AS (
  SELECT DISTINCT {_id('rep_id')} AS rep_id, run_at FROM report_archive
  WHERE {_id('rep_id')} IS NOT NULL AND run_at < DATE '{AS_OF}'
  UNION SELECT rep_id, TIMESTAMP '{AS_OF} 00:00:00' FROM targets WHERE rep_id IS NOT NULL),
owners AS (
  SELECT DISTINCT c.rep_id, (SELECT max(r.run_at) FROM runs r WHERE r.rep_id = c.rep_id
                             AND CAST(r.run_at AS DATE) <= c.contacted_on) AS run_at
  FROM contact_days c)
SELECT rep_id, run_at, row_number() OVER (PARTITION BY rep_id ORDER BY run_at),
       (rep_id, run_at) IN (SELECT (rep_id, run_at) FROM owners WHERE run_at IS NOT NULL)
FROM runs""")

CONTACT_OUTCOMES_SQL = _chain(f""", {_CONTACT_DAYS},
happened AS (
  SELECT rep_id, CAST(requested_at AS DATE) AS day, 1 AS answered, 0 AS was_read FROM meet
  WHERE requester = 'MR' AND status IN ('FIXED', 'CANCELED')
  UNION ALL SELECT rep_id, CAST(updated_at AS DATE), 0, 1 FROM chat
  WHERE trim(reader_id, {_WS}) NOT IN {_TOKENS})
SELECT c.rep_id, c.contacted_on,
       coalesce(sum(answered) FILTER (WHERE day < contacted_on), 0),
       coalesce(sum(answered) FILTER (WHERE day > contacted_on), 0),
       coalesce(sum(was_read) FILTER (WHERE day < contacted_on), 0),
       coalesce(sum(was_read) FILTER (WHERE day > contacted_on), 0),
       least(30, {_age('contacted_on')})
FROM contact_days c LEFT JOIN happened h ON h.rep_id = c.rep_id AND day <= DATE '{AS_OF}'
  AND abs(date_diff('day', contacted_on, day)) <= 30
GROUP BY c.rep_id, c.contacted_on""")

ACTIVE_DOCTOR_HISTORY_SQL = _chain(f""",
exports AS (
  SELECT *, {_id('doctor_id')} AS doctor, {_id('hospital_id')} AS hospital FROM doctor_exports),
days AS (
  SELECT DISTINCT CAST(exported_at AS DATE) AS day FROM exports WHERE exported_at IS NOT NULL),
states AS (
  SELECT * FROM days JOIN exports ON CAST(exported_at AS DATE) <= day WHERE doctor IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, doctor
                             ORDER BY exported_at DESC, row_no DESC) = 1),
firsts AS (
  SELECT doctor, CAST(min(t) AS DATE) AS first_day FROM (
    SELECT {_id('doctor_id')} AS doctor, updated_at AS t FROM doctor_chats
    UNION ALL SELECT doctor_id, requested_at FROM meet WHERE status = 'FIXED') GROUP BY doctor)
SELECT day, hospital, count(*), count(*) FILTER (
  WHERE date_diff('day', CAST(last_access_at AS DATE), day) <= 7 AND first_day <= day
    AND NOT coalesce(contains(hospital_name, 'Dr.NEXA') OR contains(hospital_name, 'テスト'), false)
    AND NOT coalesce(contains(lower(doctor_name), 'test'), false))
FROM states LEFT JOIN firsts USING (doctor) WHERE hospital IS NOT NULL GROUP BY day, hospital""")

DOCTOR_CALL_LIST_SQL = _chain(f""",
visits AS (
  SELECT rep_id, hospital_id, true AS bought FROM targets
  UNION ALL SELECT rep_id, hospital_id, false FROM coverage
  WHERE rep_id IN (SELECT rep_id FROM targets)),
places AS (SELECT rep_id, hospital_id, bool_or(bought) AS bought FROM visits GROUP BY ALL),
people AS (
  SELECT hospital_id, doctor_id, doctor_name FROM active WHERE doctor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hospital_id, doctor_id ORDER BY row_no) = 1),
asked AS (
  SELECT rep_id, doctor_id, count(*) AS n, max(requested_at) AS t FROM meet
  WHERE requester = 'MR' GROUP BY ALL),
answered AS (
  SELECT rep_id, {_id('reader_id')} AS doctor_id, count(*) AS n FROM chat GROUP BY ALL)
SELECT p.rep_id, p.hospital_id, d.doctor_id, d.doctor_name, p.bought, coalesce(a.n, 0), a.t,
       coalesce(r.n, 0)
FROM places p JOIN people d ON p.hospital_id = d.hospital_id
LEFT JOIN asked a ON a.rep_id = p.rep_id AND a.doctor_id = d.doctor_id
LEFT JOIN answered r ON r.rep_id = p.rep_id AND r.doctor_id = d.doctor_id""")


def _links(table: str, source: str, column: str) -> str:
    known = {"rep_id": "roster", "hospital_id": "directory", "doctor_id": "docs"}[column]
    lost = f"id IS NOT NULL AND id NOT IN (SELECT {column} FROM {known} WHERE {column} IS NOT NULL)"
    return (f"SELECT '{table}', '{column}', count(*), count(*) FILTER (WHERE id IS NULL), "
            f"count(*) FILTER (WHERE {lost}), count(DISTINCT id) FILTER (WHERE {lost}) "
            f"FROM (SELECT {_id(column)} AS id FROM {source})")


INPUT_LINK_AUDIT_SQL = _chain("\nUNION ALL ".join(_links(*x) for x in (
    ("rep_roster", "roster", "rep_id"), ("hospital_assignments", "assign", "rep_id"),
    ("hospital_assignments", "assign", "hospital_id"),
    ("hospital_directory", "hospital_directory", "hospital_id"),
    ("plan_purchases", "plan_purchases", "rep_id"),
    ("plan_purchases", "plan_purchases", "hospital_id"),
    ("doctor_users", "doctor_users", "doctor_id"), ("doctor_users", "doctor_users", "hospital_id"),
    ("meeting_requests", "meeting_requests", "rep_id"),
    ("meeting_requests", "meeting_requests", "doctor_id"),
    ("doctor_chats", "doctor_chats", "doctor_id"), ("rep_chats", "rep_chats", "rep_id"),
    ("contact_log", "contact_log", "rep_id"), ("contact_log", "contact_log", "hospital_id"))))

BUYER_RETENTION_SQL = _chain(f""",
bought AS (
  SELECT {_id('rep_id')} AS rep, {_id('hospital_id')} AS hospital,
         CASE WHEN regexp_full_match(trim(purchased_at, {_WS}), '{_STRICT}')
              THEN TRY_CAST(trim(purchased_at, {_WS}) AS TIMESTAMP) END AS t FROM plan_purchases),
cohorts AS (
  SELECT rep, date_trunc('month', min(t))::DATE AS cohort FROM bought
  WHERE rep IS NOT NULL AND t IS NOT NULL GROUP BY rep),
months AS (
  SELECT cohort, unnest(generate_series(cohort, DATE '2025-03-01', INTERVAL 1 MONTH))::DATE AS month
  FROM (SELECT DISTINCT cohort FROM cohorts)),
acts AS (
  SELECT DISTINCT rep_id AS rep, date_trunc('month', t)::DATE AS month FROM (
    SELECT rep_id, updated_at AS t FROM chat
    UNION ALL SELECT rep_id, requested_at FROM meet WHERE requester = 'MR')),
grown AS (
  SELECT m.cohort, m.month, b.rep FROM months m JOIN cohorts b USING (cohort) JOIN bought p USING (rep)
  WHERE p.t < m.month + INTERVAL 1 MONTH GROUP BY ALL HAVING count(DISTINCT p.hospital) >= 2)
SELECT m.cohort, m.month, count(*), count(a.rep), count(g.rep)
FROM months m JOIN cohorts b USING (cohort) LEFT JOIN acts a ON a.rep = b.rep AND a.month = m.month
LEFT JOIN grown g ON g.rep = b.rep AND g.month = m.month GROUP BY ALL""")

MOVED_DOCTOR_LEADS_SQL = _chain(f""",
stays AS (
  SELECT *, lag(hospital) OVER w AS before, row_number() OVER w AS place FROM (
    SELECT *, {_id('doctor_id')} AS doctor, {_id('hospital_id')} AS hospital FROM doctor_exports)
  WHERE doctor IS NOT NULL AND hospital IS NOT NULL AND exported_at IS NOT NULL
  WINDOW w AS (PARTITION BY doctor ORDER BY exported_at, row_no)),
moves AS (
  SELECT doctor, before, hospital, exported_at::DATE AS moved_on FROM stays WHERE before <> hospital
  QUALIFY row_number() OVER (PARTITION BY doctor ORDER BY place DESC) = 1),
ends AS (
  SELECT * FROM stays QUALIFY row_number() OVER (PARTITION BY doctor ORDER BY place DESC) = 1),
met AS (
  SELECT rep_id, doctor_id AS doctor, 1 AS fixed, 0 AS seen FROM meet WHERE status = 'FIXED'
  UNION ALL SELECT rep_id, {_id('reader_id')}, 0, 1 FROM chat)
SELECT c.rep_id, doctor, any_value(m.before), any_value(m.hospital), any_value(moved_on), sum(fixed),
       sum(seen),
       (c.rep_id, any_value(m.hospital)) IN (SELECT (rep_id, hospital_id) FROM coverage
                                             WHERE rep_id IS NOT NULL AND hospital_id IS NOT NULL),
       (c.rep_id, any_value(m.hospital)) IN (SELECT (rep_id, hospital_id) FROM labels
                                             WHERE rep_id IS NOT NULL AND hospital_id IS NOT NULL)
FROM moves m JOIN met c USING (doctor)
WHERE c.rep_id IS NOT NULL AND doctor IN (
  SELECT doctor FROM ends WHERE
    NOT coalesce(contains(hospital_name, 'Dr.NEXA') OR contains(hospital_name, 'テスト'), false)
    AND NOT coalesce(contains(lower(doctor_name), 'test'), false))
GROUP BY c.rep_id, doctor""")

CHAT_STALL_ALERT_SQL = _chain(f""",
earlier AS (SELECT * FROM chat WHERE rep_id IS NOT NULL AND updated_at < DATE '{AS_OF}'),
latest_readers AS (
  SELECT DISTINCT rep_id, updated_at, arg_max(reader_id, row_no) FILTER (
    WHERE reader_id IS NOT NULL AND reader_id NOT IN {_TOKENS}) OVER (
    PARTITION BY rep_id ORDER BY updated_at RANGE UNBOUNDED PRECEDING) AS reader FROM earlier),
steps AS (
  SELECT *, updated_at::DATE + 5 AS due,
         lead(updated_at) OVER (PARTITION BY rep_id ORDER BY updated_at) AS resumed FROM latest_readers)
SELECT rep_id, updated_at, due, resumed FROM steps
WHERE due <= DATE '{AS_OF}' AND (resumed IS NULL OR resumed::DATE >= due)
  AND coalesce(trim(reader, {_WS}), '') = ''""")
