"""Global 1..n ranks without funnelling all rows through one partition.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into a single task. Here
the rows are range-partitioned and sorted by the order instead; each row takes its position
inside its partition from ``monotonically_increasing_id`` (whose upper bits are the partition
index), and a per-partition offset computed from one small count per partition completes the
rank. The sorted rows and their ids are written once to the session's shared folder first,
so both halves see the same ids even if executors are lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.session import materialize

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row in ``order`` over the whole frame.

    Ties are broken by the engine's sort, so give ``order`` enough keys to be total.
    """
    sorted_rows = materialize(
        df.orderBy(*order).withColumn("__id", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright(F.col("__id"), _LOCAL_BITS)
    local = F.col("__id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = sorted_rows.groupBy(part.alias("__p")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a running sum over at most a few thousand rows.
    offsets = sizes.select(
        "__p", (F.sum("__n").over(Window.orderBy("__p")) - F.col("__n")).alias("__off"))
    ranked = sorted_rows.withColumn("__p", part).join(F.broadcast(offsets), "__p", "inner")
    return ranked.select(*df.columns,
                         (F.col("__off") + local + F.lit(1)).cast("bigint").alias(name))
