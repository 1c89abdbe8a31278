"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents its predecessor kept. All but
the last return documents with their own columns; the last returns packed pieces. Ids may be null
or repeated: stages that compare documents tell rows apart by a key of their own. An empty table
passes through every stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.llm.exact_dedup import find_exact_duplicates
from outreach.llm.packing import pack_documents
from outreach.llm.quality_rules import judge_quality
from outreach.llm.row_keys import ROW_KEY, with_row_keys
from outreach.llm.simhash_dedup import find_near_duplicates
from outreach.llm.substring_dedup import remove_repeated_passages
from outreach.llm.tokens import tokenizer_file
from outreach.session import materialize

log = logging.getLogger(__name__)


def _keep(docs: DataFrame, keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose key is in ``kept``, with their own columns."""
    return keyed.join(kept, ROW_KEY, "left_semi").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that miss a quality threshold; null and empty texts are among them."""
    keyed = with_row_keys(docs)
    kept = judge_quality(keyed, ROW_KEY).where("kept").select(F.col("doc_id").alias(ROW_KEY))
    return _keep(docs, keyed, kept)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each distinct text, the one with the largest id."""
    keyed = with_row_keys(docs)
    kept = find_exact_duplicates(keyed, ROW_KEY).where("kept").select(
        F.col("doc_id").alias(ROW_KEY))
    return _keep(docs, keyed, kept)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the one with the smallest id."""
    keyed = with_row_keys(docs)
    kept = find_near_duplicates(keyed, ROW_KEY).where("doc_id = component_id").select(
        F.col("doc_id").alias(ROW_KEY))
    return _keep(docs, keyed, kept)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages that repeat across or within documents out of the texts.

    Documents stay, and a text without such a passage stays as it is, white space included.
    """
    keyed = with_row_keys(docs)
    changed = remove_repeated_passages(keyed, ROW_KEY).where("n_removed > 0").select(
        F.col("doc_id").alias(ROW_KEY), F.col("kept_text").alias("__kept_text"))
    text = F.coalesce("__kept_text", "text")
    new = {"text": text, "n_chars": F.when(F.col("__kept_text").isNull(), F.col("n_chars"))
           .otherwise(F.length("__kept_text")) if "n_chars" in docs.columns else None}
    return keyed.join(changed, ROW_KEY, "left").select(*(
        new[c].cast(docs.schema[c].dataType).alias(c) if new.get(c) is not None else F.col(c)
        for c in docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the remaining texts and packs them into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file(None, "byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        log.info("stage: %s", name)
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
