"""Equi-joins whose tasks stay small whatever keys the rows share.

A fan-out join pairs every row on one side with every row of the same key on the other, and one busy
key puts all its pairs into one task. ``block_join`` limits the pairs of a task: where a key has more,
it cuts the key's rows on both sides into blocks and copies each row to all blocks of the other side,
so every pair meets exactly once. Without such a key it is a plain join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.session import materialize

#: Pairs of one key that a task makes at most, about; their rows take some hundred MB.
TASK_PAIRS = 10_000_000


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """``(key, rows)`` for non-null keys."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def _blocks(own: Column, other: Column, task_pairs: int) -> Column:
    """Number of blocks for a key's rows on one side, given its rows on the other.

    Square blocks copy the fewest rows. A side that is shorter than a square's edge stays whole, and
    the other side's blocks are longer instead.
    """
    edge = F.greatest(F.lit(task_pairs ** 0.5), F.lit(task_pairs) / other)
    return F.ceil(own / edge).cast("bigint")


def busy_keys(left_rows: DataFrame, right_rows: DataFrame, key: str,
              task_pairs: int = TASK_PAIRS) -> DataFrame:
    """``(key, left_blocks, right_blocks)`` for keys with more than ``task_pairs`` pairs."""
    counts = left_rows.select(key, F.col("rows").cast("double").alias("l")).join(
        right_rows.select(key, F.col("rows").cast("double").alias("r")), key)
    return counts.where(F.col("l") * F.col("r") > task_pairs).select(
        key, _blocks(F.col("l"), F.col("r"), task_pairs).alias("left_blocks"),
        _blocks(F.col("r"), F.col("l"), task_pairs).alias("right_blocks"))


def block_join(left: DataFrame, right: DataFrame, key: str, task_pairs: int = TASK_PAIRS,
               left_rows: DataFrame | None = None) -> DataFrame:
    """Inner equi-join on ``key`` whose tasks make at most about ``task_pairs`` pairs of one key.

    Output columns: ``key``, then the other columns of ``left``, then those of ``right``. Rows are
    dealt to blocks by a hash of their values, so a repeated task deals them the same way.
    ``left_rows`` may give ``rows_per_key`` of ``left`` if it is at hand. The keys to cut are found
    and written first, so the planner knows how many there are before it chooses to broadcast them.
    """
    columns = [key, *(c for c in left.columns if c != key), *(c for c in right.columns if c != key)]
    busy = materialize(busy_keys(left_rows if left_rows is not None else rows_per_key(left, key),
                                 rows_per_key(right, key), key, task_pairs), "busy-keys")
    if busy.isEmpty():
        return left.join(right, key).select(*columns)

    blocks = [key, "left_block", "right_block"]
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other."""
        one = F.lit(1).cast("bigint")
        block = F.pmod(F.xxhash64(*df.columns), F.coalesce(f"{own}_blocks", one))
        every = F.explode(F.sequence(one - one, F.coalesce(f"{other}_blocks", one) - one))
        rows = df.join(busy, key, "left").select(
            *df.columns, block.alias(f"{own}_block"), every.alias(f"{other}_block"))
        # With a given number of tasks, blocks stay apart although their rows take little space.
        return rows.repartition(tasks, *blocks)

    return dealt(left, "left", "right").join(dealt(right, "right", "left"), blocks).select(*columns)
