"""Plans over the links between tables: whom a rep may call, and IDs that find no match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.text import normalize_id
from outreach.operators.skew import block_join
from outreach.plans.masters import shard_rows
from outreach.rules import DEFAULT, Settings

# --- call list -----------------------------------------------------------------------------


def rep_hospitals(targets: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per target rep, each purchased or covered hospital once, and whether it was purchased."""
    covered = coverage.join(targets.select("rep_id"), "rep_id", "left_semi")
    return (targets.select("rep_id", "hospital_id", F.lit(True).alias("at_purchased_hospital"))
            .unionByName(covered.select("rep_id", "hospital_id",
                                        F.lit(False).alias("at_purchased_hospital")))
            .where("rep_id is not null and hospital_id is not null")
            .groupBy("rep_id", "hospital_id")
            .agg(F.max("at_purchased_hospital").alias("at_purchased_hospital")))


def doctor_call_list(hospitals: DataFrame, active: DataFrame, meetings: DataFrame,
                     rep_chats: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per target rep and hospital, its active doctors and the rep's earlier contact with each.

    ``hospitals`` comes from ``rep_hospitals``. Requests count if the rep made them, whatever
    became of them; chats count if the doctor was their reader.
    """
    doctors = (active.where("doctor_id is not null and hospital_id is not null")
               .groupBy("hospital_id", "doctor_id")
               .agg(F.min_by("doctor_name", "row_no").alias("doctor_name")))
    reps = hospitals.select("rep_id")
    requests = (meetings.where(F.col("requester") == settings.rep_requester)
                .join(reps, "rep_id", "left_semi")
                .select("rep_id", "doctor_id", F.lit(1).alias("request"), "requested_at",
                        F.lit(0).alias("read")))
    read = rep_chats.join(reps, "rep_id", "left_semi").select(
        "rep_id", normalize_id("reader_id").alias("doctor_id"), F.lit(0).alias("request"),
        F.lit(None).cast("timestamp_ntz").alias("requested_at"), F.lit(1).alias("read"))
    contact = (requests.unionByName(read).where("doctor_id is not null")
               .groupBy("rep_id", "doctor_id")
               .agg(F.sum("request").alias("request_count"),
                    F.max("requested_at").alias("last_request_at"),
                    F.sum("read").alias("read_count")))
    return (block_join(hospitals, doctors, "hospital_id")
            .join(contact, ["rep_id", "doctor_id"], "left")
            .select("rep_id", "hospital_id", "doctor_id", "doctor_name", "at_purchased_hospital",
                    F.coalesce("request_count", F.lit(0)).alias("request_count"),
                    "last_request_at", F.coalesce("read_count", F.lit(0)).alias("read_count")))


# --- link audit ----------------------------------------------------------------------------

#: The table that lists all IDs of a kind.
LISTING_TABLES = {"rep_id": "rep_roster", "hospital_id": "hospital_directory",
                  "doctor_id": "doctor_users"}


def link_columns(frame: DataFrame) -> list[str]:
    return [c for c in frame.columns if c in LISTING_TABLES]


def audited_inputs(frames: dict[str, DataFrame],
                   settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """The canonical inputs without rows of stray roster and assignment files."""
    return frames | {
        "rep_roster": shard_rows(frames["rep_roster"], settings.roster_shard_pattern),
        "hospital_assignments": shard_rows(frames["hospital_assignments"],
                                           settings.assignment_shard_pattern)}


def id_usage(frames: dict[str, DataFrame]) -> DataFrame:
    """Per table, ID column and ID (or null): its number of ``rows``, and whether it is ``known``.

    Each table is read once and added up per ID before anything is joined.
    """
    used = None
    for table, frame in frames.items():
        ids = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("id"))
                                  for c in link_columns(frame)])).alias("x")
        counts = (frame.select(ids).groupBy("x.column_name", "x.id")
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("table_name", F.lit(table)))
        used = counts if used is None else used.unionByName(counts)
    listed = None
    for column, table in LISTING_TABLES.items():
        ids = (frames[table].select(F.lit(column).alias("column_name"), F.col(column).alias("id"))
               .where("id is not null").distinct())
        listed = ids if listed is None else listed.unionByName(ids)
    return (used.join(listed.withColumn("known", F.lit(True)), ["column_name", "id"], "left")
            .select("table_name", "column_name", "id", "rows",
                    F.coalesce("known", F.lit(False)).alias("known")))


def input_link_audit(spark: SparkSession, usage: DataFrame,
                     frames: dict[str, DataFrame]) -> DataFrame:
    """Blank and unknown IDs per table and ID column; an empty table has a row of zeros."""
    every = spark.createDataFrame([(t, c) for t, f in frames.items() for c in link_columns(f)],
                                  "table_name string, column_name string")
    blank, unknown = F.col("id").isNull(), F.col("id").isNotNull() & ~F.col("known")
    counts = usage.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(blank, F.col("rows"))).alias("blank_count"),
        F.sum(F.when(unknown, F.col("rows"))).alias("unknown_count"),
        F.count_if(unknown).alias("unknown_ids"))
    return every.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in (
            "row_count", "blank_count", "unknown_count", "unknown_ids")])


def unlinked_rows(frame: DataFrame, table: str, usage: DataFrame) -> DataFrame:
    """Rows of ``frame`` with a blank or unknown ID, and ``unlinked``, the columns at fault."""
    out, faults = frame, []
    for column in link_columns(frame):
        unknown = usage.where((F.col("table_name") == table) & (F.col("column_name") == column)
                              & ~F.col("known") & F.col("id").isNotNull())
        flag = f"__unknown_{column}"
        out = out.join(unknown.select(F.col("id").alias(column), F.lit(True).alias(flag)),
                       column, "left")
        faults.append(F.when(F.col(column).isNull() | F.col(flag), F.lit(column)))
    return (out.select(*frame.columns, F.concat_ws(",", *faults).alias("unlinked"))
            .where("unlinked <> ''"))
