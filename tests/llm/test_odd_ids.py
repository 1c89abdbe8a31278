"""Every operator on documents whose ids are missing or repeated: each row counts by itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from outreach.llm import (exact_dedup, language_id, packing, quality_rules, sentence_pieces,
                          simhash_dedup, substring_dedup, token_counts, token_files)
from outreach.llm.row_keys import ROW_KEY, with_row_keys

IDS = [None, None, None, 4, 4, 4, 9]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["one two", "one two", None, "one two", "three", "", "three"]
    return spark.createDataFrame([(i, t, "en") for i, t in zip(IDS, texts)],
                                 "doc_id long, text string, lang string").repartition(3)


def ids(rows, column="doc_id") -> list:
    return sorted((r[column] for r in rows.collect()), key=lambda i: (i is not None, i))


def test_rows_are_not_merged(docs):
    assert ids(quality_rules.judge_quality(docs)) == IDS
    assert ids(substring_dedup.remove_repeated_passages(docs, sketch_bits=16)) == IDS
    assert ids(language_id.identify_languages(docs, language_id.train_language_model(docs))) == IDS


def test_rows_are_told_apart_by_keys(docs):
    keyed = with_row_keys(docs)
    exact = exact_dedup.find_exact_duplicates(keyed, ROW_KEY)
    assert exact.count() == len(IDS) and exact.where("kept").count() == 3
    near = simhash_dedup.find_near_duplicates(keyed, ROW_KEY)
    assert near.count() == len(IDS) and near.where("doc_id = component_id").count() == 3


def test_tokens_keep_every_row(docs, vocabulary, tmp_path):
    path = vocabulary("byte_bpe_50k.json")
    files = token_files.write_token_files(docs, f"file://{tmp_path}/a", path, end_id=1)
    read = token_files.checked_token_files(files, f"file://{tmp_path}/a")
    assert ids(read) == IDS
    assert [r.doc_id for r in read.orderBy("start").collect()] == IDS
    assert ids(packing.pack_documents(docs, path, end_id=1)) == IDS
    assert token_counts.encoded_lengths(docs, path).agg(F.count("*")).first()[0] == len(IDS)
    assert ids(sentence_pieces.encode_pieces(docs, vocabulary("piece_bpe_32k.model"))) == IDS


def test_places_are_the_same_every_time(spark, vocabulary, odd_docs):
    """As after a lost executor: the packed rows are computed twice from the written pieces."""
    packed = packing.pack_documents(odd_docs, vocabulary("byte_bpe_50k.json"), 2, capacity=64)
    rows = [sorted(map(tuple, packed.repartition(n).collect())) for n in (1, 5)]
    assert rows[0] == rows[1]
