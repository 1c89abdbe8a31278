"""Connected components of a link table that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that links reach and that is not the smallest itself.

    ``links`` has whole-number columns ``a`` and ``b``; ``root`` is the smallest node of the
    component. Each round links every node's larger neighbours, then its smaller ones, to its
    smallest neighbour, which keeps components whole and soon turns each into a star. Every round
    is written, so a lost executor repeats that round only.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b")
                                     .alias("root")).where("node <> root").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node", "root")
                          .cast("decimal(38,0)")).alias("sum")).first()
        if state == before or state["n"] == 0:
            return links
        before = state
        both = links.union(links.select(F.col("root"), F.col("node"))).toDF("node", "next")
        nearest = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("root"))
        larger = (both.where("next > node").join(nearest, "node")
                  .select(F.col("next").alias("node"), "root").distinct())
        nearest = larger.groupBy("node").agg(F.min("root").alias("nearest"))
        smaller = larger.join(nearest, "node").select(
            F.when(F.col("root") == F.col("nearest"), F.col("node")).otherwise(F.col("root"))
            .alias("node"), F.col("nearest").alias("root"))
        links = materialize(smaller.where("node <> root").distinct(), "links")
