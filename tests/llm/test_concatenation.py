"""Concatenated and cut sequences against the tokenizer library's own ids."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from outreach.llm import concatenation
from tests.llm.test_tokens import library_ids


@pytest.mark.parametrize("size", [1, 8, 64, 1 << 20])
def test_sequences_hold_every_token_once(spark, vocabulary, odd_docs, odd_texts, size):
    path = vocabulary("byte_bpe_50k.json")
    want = dict(zip(range(0, 3 * len(odd_texts), 3), library_ids(path, odd_texts, 1)))
    stream = concatenation.encode_stream(odd_docs.repartition(5), path, end_id=1)
    rows = concatenation.cut_stream(stream, size).collect()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist()
                 for r in concatenation.stream_sequences(stream, size).collect()}
    places = {}
    for r in rows:
        ids = want[r.doc_id]
        part = ids[r.start:r.start + r.length]
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == part
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(np.array(part, "<u4")), len(ids))
        places.setdefault(r.doc_id, []).extend(range(r.start, r.start + r.length))
    assert {d: sorted(p) for d, p in places.items()} == {d: [*range(len(i))] for d, i in want.items()}
    assert sum(r.length for r in rows) == sum(map(len, sequences.values()))
    short = [len(ids) for ids in sequences.values() if len(ids) < size]
    assert len(set(short)) == len(short) and all(n & n - 1 == 0 for n in short)
    assert all(len(ids) <= size for ids in sequences.values())


def test_windows_cover_the_stream():
    for total in range(70):
        windows = concatenation.Windows(total, 16)
        run, window, start, end = windows.cut(np.zeros(min(total, 1), int), np.full(min(total, 1), total))
        assert [*start, total] == [0, *end]
        sizes = (end - start).tolist()
        assert sizes == [16] * (total // 16) + [n for n in (8, 4, 2, 1) if total % 16 & n]
        assert windows.at(np.arange(total)).tolist() == np.repeat(window, sizes).tolist()


def test_repeated_and_missing_ids(spark, vocabulary, no_docs):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)],
                                 "doc_id long, text string").withColumn("ids", F.lit("x"))
    path = vocabulary("byte_bpe_50k.json")
    rows = concatenation.cut_stream(concatenation.encode_stream(docs, path, 1)).collect()
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in rows if r.start == 0) == [
        (0, 1), (0, 2), (1, 3), (1, 3)]
    nothing = concatenation.encode_stream(no_docs, path, 1)
    assert concatenation.cut_stream(nothing).count() == 0
    assert concatenation.stream_sequences(nothing).count() == 0
