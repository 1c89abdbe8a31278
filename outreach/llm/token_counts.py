"""Token counts of a corpus for every context limit, from an exact length histogram.

Documents are counted by encoded length. With running sums from the longest length down, one row
per length answers how many documents and tokens a context of that many tokens holds, cuts off or
leaves out, and each document count quantile, without touching the documents again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.llm.tokens import encoded_blocks, share_tokenizer, tokenizer_file


def encoded_lengths(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                    end_id: int | None = None) -> DataFrame:
    """One row per document: its number of tokens, ``n_tokens`` (null text: empty)."""
    encode = encoded_blocks(share_tokenizer(docs.sparkSession, tokenizer_path), end_id, "text")

    def count(batches):
        for _, _, bounds in encode(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(bounds))], ["n_tokens"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(
        count, "n_tokens bigint")


def length_table(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """The length histogram with suffix sums; one row per distinct length, taken as a limit.

    - ``context_limit``: the length; ``n_docs``: documents of exactly that length
    - ``docs_longer``, ``tokens_longer``: documents over the limit and all their tokens
    - ``total_tokens``: tokens of the corpus
    - ``truncated_tokens``: tokens left when each document is cut at the limit
    - ``share_within``: part of the documents that fit whole, so the first row reaching q is the
      q-quantile of lengths

    For a limit between two rows, truncated_tokens grows by docs_longer per token. Null lengths
    are ignored; no documents give no rows. Work after the count depends on the number of distinct
    lengths only, not on the corpus.
    """
    histogram = (lengths.where(F.col(length_col).isNotNull())
                 .groupBy(F.col(length_col).cast("bigint").alias("context_limit"))
                 .agg(F.count(F.lit(1)).alias("n_docs")))
    longer = Window.orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("context_limit") * F.col("n_docs")
    return (histogram
            .withColumn("docs_longer", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
            .withColumn("tokens_longer", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
            .withColumn("total_tokens", F.sum(tokens).over(everything))
            .withColumn("truncated_tokens", F.col("total_tokens") - F.col("tokens_longer")
                        + F.col("docs_longer") * F.col("context_limit"))
            .withColumn("share_within",
                        1 - F.col("docs_longer") / F.sum("n_docs").over(everything)))


def document_token_counts(spark: SparkSession, data_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary, for every context limit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return length_table(encoded_lengths(docs, tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")))
