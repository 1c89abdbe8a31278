"""Exact duplicates through an extendible-hash index kept on shared files.

Equal texts have equal 64-bit keys. The index keeps each distinct text in the bucket of its key. A
bucket holds the keys that share their first bits; a directory, by the first 16 bits, says how many.
It starts with one bucket and doubles while a bucket holds too many keys, splitting only overfull
ones. The task that owns a bucket gets all texts of its key range, compares their bytes and chains
different texts that share a key. Whether documents are equal is decided there and nowhere else.

Copies of frequent texts are merged before they are moved, so a text that makes up a third of the
corpus costs no more than others. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.session import materialize

#: Bits of a key that the directory looks at. It has at most 2**MAX_DEPTH rows, for any corpus.
MAX_DEPTH = 16
BUCKET_ENTRIES = 4096
#: Keys with more documents are merged before their texts are sent to an owner.
HOT_DOCUMENTS = 1000
_DEEPEST = 63


def grow_directory(entries: Mapping[int, int], bucket_entries: int = BUCKET_ENTRIES,
                   max_depth: int = MAX_DEPTH) -> list[tuple[int, int]]:
    """The directory as (first slot, last slot) of each bucket at ``max_depth``, in key order.

    ``entries`` counts index entries by the first ``max_depth`` bits of their key. Each doubling
    adds one bit and splits the buckets with more than ``bucket_entries`` entries.
    """
    slots = 1 << max_depth
    below = [0] * (slots + 1)
    for slot in range(slots):
        below[slot + 1] = below[slot] + entries.get(slot, 0)
    buckets = [(0, slots - 1)]
    for _ in range(max_depth):
        halves = []
        for low, high in buckets:
            if below[high + 1] - below[low] > bucket_entries and low < high:
                middle = (low + high) // 2
                halves += [(low, middle), (middle + 1, high)]
            else:
                halves.append((low, high))
        if len(halves) == len(buckets):
            break
        buckets = halves
    return buckets


def build_directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``(slot, depth)``: how many first bits of a key name its bucket, by its first 16 bits.

    ``keys`` holds distinct keys. Slots that are overfull by themselves are split further, as long as
    their keys differ.
    """
    spark, slot = keys.sparkSession, F.shiftrightunsigned("key", 64 - MAX_DEPTH).alias("slot")
    entries = {r["slot"]: r["count"] for r in keys.groupBy(slot).count().collect()}
    depths, overfull = {}, []
    for low, high in grow_directory(entries, bucket_entries):
        depths |= dict.fromkeys(range(low, high + 1), MAX_DEPTH + 1 - (high - low + 1).bit_length())
        if low == high and entries.get(low, 0) > bucket_entries:
            overfull.append(low)
    # Keys are spread evenly unless they collide, so the first guess is mostly deep enough.
    depth = MAX_DEPTH + (max(entries.values(), default=0) // bucket_entries).bit_length()
    while overfull:
        depth = min(depth, _DEEPEST)
        depths |= dict.fromkeys(overfull, depth)
        if depth == _DEEPEST:
            break
        within = keys.select("key", slot).join(
            spark.createDataFrame([(n,) for n in overfull], "slot bigint"), "slot")
        overfull = [r["slot"] for r in within.groupBy(
            "slot", F.shiftrightunsigned("key", 64 - depth).alias("prefix")).count()
            .where(F.col("count") > bucket_entries).select("slot").distinct().collect()]
        depth += 4
    return spark.createDataFrame(list(depths.items()), "slot bigint, depth int")


def _with_buckets(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """``rows`` plus ``bucket``, the least key of the bucket that their key belongs to."""
    first_bits = "shiftrightunsigned(shiftrightunsigned(key, 1), 63 - depth)"
    return (rows.withColumn("slot", F.shiftrightunsigned("key", 64 - MAX_DEPTH))
            .join(F.broadcast(directory), "slot")
            .select(*rows.columns, F.expr(f"shiftleft({first_bits}, 64 - depth)").alias("bucket")))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                key: Callable[[Column], Column] = F.xxhash64,
                bucket_entries: int = BUCKET_ENTRIES, hot_documents: int = HOT_DOCUMENTS,
                earlier: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Writes the index of all distinct texts to the shared folder; returns it and its directory.

    One row per distinct text: ``bucket``, ``key``, ``chain`` (0, or the place among different
    texts with that key), ``text``, ``text_sha256``, ``keep_id`` (the largest id with that text) and
    ``group_size``. ``earlier`` is an index of other documents to which these are added, made with
    the same ``key``; it stays as it is.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(key(text).alias("key"), text.alias("text"), F.col(id_col).alias("keep_id"),
                       F.lit(1).cast("bigint").alias("group_size"))
    if earlier is not None:
        rows = rows.union(earlier.select(*rows.columns))
    keys = materialize(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "dedup-keys")
    directory = materialize(build_directory(keys, bucket_entries), "dedup-directory")
    # Written by itself, so that the planner knows how small it is and leaves the texts in place.
    hot = materialize(keys.where(F.col("n") > hot_documents).select("key"), "dedup-hot-keys")
    merge = [F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")]
    few = rows.join(hot, "key", "left_anti").union(
        rows.join(hot, "key", "left_semi").groupBy("key", "text").agg(*merge).select(*rows.columns))

    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owned = _with_buckets(few, directory).repartition(owners, "bucket")
    compared = owned.groupBy("bucket", "key", "text").agg(*merge).withColumn(
        "text_sha256", F.sha2(F.col("text").cast("binary"), 256))
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256")) - 1
    index = materialize(compared.withColumn("chain", chain), "dedup-index")
    return index, directory


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          key: Callable[[Column], Column] = F.xxhash64,
                          bucket_entries: int = BUCKET_ENTRIES, hot_documents: int = HOT_DOCUMENTS,
                          earlier: DataFrame | None = None) -> DataFrame:
    """One row per document with the document that stays for its text.

    Columns: ``doc_id``, ``keep_id`` (of equal texts, the largest id), ``group_size``, ``kept``,
    ``text_sha256``. Texts are compared unchanged; null counts as empty. Where equal texts share the
    largest id, or have none, each row with it is kept: use ``with_row_keys`` to tell such rows
    apart. With ``earlier``, the index of other documents, those count as well. No documents give no
    rows.
    """
    index, directory = build_index(docs, id_col, text_col, key, bucket_entries, hot_documents, earlier)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    asked = docs.select(F.col(id_col).alias("doc_id"), key(text).alias("key"),
                        F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    found = index.select("bucket", "key", "text_sha256", "keep_id", "group_size")
    return (_with_buckets(asked, directory).join(found, ["bucket", "key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return find_exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
