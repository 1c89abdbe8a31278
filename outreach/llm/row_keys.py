"""A distinct whole-number key for every row of a table whose ids may repeat or be null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.operators.ranking import global_rank

ROW_KEY = "__row_key"


def with_row_keys(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` plus a key that orders rows like their ids.

    Where ids are distinct and not null, the key is the id itself and no row is moved. Otherwise
    rows are numbered in order of id, nulls first.
    """
    key = F.col(id_col).cast("bigint")
    odd = docs.select(key.alias("k")).groupBy("k").count().where("k is null or count > 1")
    if odd.isEmpty():
        return docs.withColumn(ROW_KEY, key)
    return global_rank(docs, [F.col(id_col).asc_nulls_first()], ROW_KEY)
