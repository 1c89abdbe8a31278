"""Token ids, files, packing, counts and pieces against the tokenizer libraries themselves."""

from __future__ import annotations

import io
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from outreach.llm import packing, packing_plan, sentence_pieces, token_counts, token_files
from outreach.llm.tokens import TokenEncoder


@cache
def library_tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def library_ids(path: str, texts, end_id: int | None = None) -> list[list[int]]:
    tokenizer = library_tokenizer(path)
    end = [] if end_id is None else [end_id]
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + end for t in texts]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_the_library(vocabulary, odd_texts, name):
    with open(vocabulary(name), encoding="utf-8") as f:
        encoder = TokenEncoder(f.read())
    ids, bounds = encoder.encode(pa.array(odd_texts), 7)
    got = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert got == library_ids(vocabulary(name), odd_texts, 7)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_are_cut_only_where_tokenizers_part_them(vocabulary, name):
    with open(vocabulary(name), encoding="utf-8") as f:
        encoder = TokenEncoder(f.read())

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text("aSt'reß×÷ñª.,&<$1\n\r\t \u00a0\u0338\u0301…"), min_size=1))
    def check(texts):
        ids, bounds = encoder.encode(pa.array(texts), None)
        got = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        assert got == library_ids(vocabulary(name), texts)

    check()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_special_strings_in_texts_have_their_own_ids(vocabulary, name):
    """At the start, middle and end of words, next to white space, cut in two by a text's end."""
    with open(vocabulary(name), encoding="utf-8") as f:
        encoder = TokenEncoder(f.read())
    end = "<|endoftext|>"
    texts = ["read <|endoftext|> now", end, f"{end}word", f"wo{end}rd", f"word{end}", f"a  {end}  b",
             end * 3, f"a.{end}\n{end}.", "<|endof", "text|>", "<|ENDOFTEXT|>", "<|startoftext|>x", None]
    ids, bounds = encoder.encode(pa.array(texts), None)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == library_ids(
        vocabulary(name), texts)


def test_pieces_equal_sentencepiece_and_decode(spark, vocabulary, odd_docs, odd_texts):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = sentence_pieces.encode_pieces(odd_docs, path).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [library.encode(t or "") for t in odd_texts]
    assert [r.decoded for r in rows] == [t or "" for t in odd_texts]


def test_length_table_answers_every_limit(spark, vocabulary, odd_docs, odd_texts, no_docs):
    path = vocabulary("byte_bpe_50k.json")
    sizes = [len(ids) for ids in library_ids(path, odd_texts)]
    rows = token_counts.length_table(token_counts.encoded_lengths(odd_docs, path)).collect()
    assert {r.context_limit: r.n_docs for r in rows} == {n: sizes.count(n) for n in sizes}
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in sizes)
        assert r.docs_longer == sum(n > r.context_limit for n in sizes)
        assert r.total_tokens == sum(sizes)
        assert r.share_within == pytest.approx(1 - r.docs_longer / len(sizes))
    assert token_counts.length_table(token_counts.encoded_lengths(no_docs, path)).count() == 0


def test_token_files_round_trip(spark, vocabulary, odd_docs, odd_texts, no_docs, tmp_path):
    path = vocabulary("word_bpe_49k.json")
    files = token_files.write_token_files(odd_docs, f"file://{tmp_path}/a", path, end_id=1)
    rows = token_files.read_token_files(files, f"file://{tmp_path}/a").orderBy("doc_id").collect()
    want = library_ids(path, odd_texts, 1)
    assert [r.ids for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    none = token_files.write_token_files(no_docs, f"file://{tmp_path}/b", path, end_id=1)
    assert token_files.read_token_files(none, f"file://{tmp_path}/b").count() == 0


def test_readers_unpack_only_the_frames_they_need():
    file = io.BytesIO()
    writer = token_files.TokenFileWriter(file, frame_tokens=10)
    docs = {i: np.arange(i, i + i % 7, dtype=np.uint32) for i in range(30)}
    for doc_id, ids in docs.items():
        writer.add(doc_id, ids)
    writer.finish()
    reader = token_files.TokenFile(file)
    opened = []
    frame = reader.frame
    reader.frame = lambda number: opened.append(number) or frame(number)
    assert {d: ids.tolist() for d, _, ids in reader.read([3, 20])} == {
        d: docs[d].tolist() for d in (3, 20)}
    assert len(opened) == 2 < len(reader.frames)
    whole = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(file.getvalue()), read_across_frames=True).read()
    assert np.frombuffer(whole, "<u4").tolist() == [n for ids in docs.values() for n in ids]
    damaged = bytearray(file.getvalue())
    damaged[int(reader.frames["packed"][0]) - 1] ^= 255
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.TokenFile(io.BytesIO(damaged)).read())


def test_packing_loses_no_token(spark, vocabulary, odd_docs, odd_texts, no_docs):
    path = vocabulary("byte_bpe_50k.json")
    want = library_ids(path, odd_texts, 2)
    pieces = packing.cut_documents(odd_docs, path, 2, capacity=64, with_ids=True)
    packed = packing.pack_pieces(packing.materialize(pieces, "test"), 64)
    rows = packed.collect()
    for i, ids in enumerate(want):
        own = sorted((r for r in rows if r.doc_id == 3 * i), key=lambda r: r.piece)
        assert [n for r in own for n in r.ids] == ids
        assert [r.length for r in own][1:] == [64] * (len(own) - 1)
        assert all(r.ids_crc32 == crc(ids[r.start:r.start + r.length]) for r in own)
    sequences = packing.assemble_sequences(packed).collect()
    assert max(len(s.ids) for s in sequences) <= 64
    assert sum(len(s.ids) for s in sequences) == sum(map(len, want))
    for r in rows:
        ids = next(s.ids for s in sequences if s.sequence_id == r.sequence_id)
        assert ids[r.offset:r.offset + r.length] == r.ids
    assert packing.pack_documents(no_docs, path, 2).count() == 0


@pytest.mark.parametrize("low, high, n", [(1, 1025, 3000), (300, 700, 20_000), (1, 40, 100_000)])
def test_packing_plan_is_close_to_the_lower_bound(low, high, n):
    lengths, counts = np.unique(np.random.default_rng(1).integers(low, high, n), return_counts=True)
    plan = packing_plan.plan_packing(dict(zip(lengths.tolist(), counts.tolist())), 1024)
    placed = np.zeros(1025, int)
    for filling in plan:
        assert sum(k * v for k, v in filling.pieces.items()) <= 1024
        for length, each in filling.pieces.items():
            placed[length] += each * filling.bins
    assert placed[lengths].tolist() == counts.tolist() and placed.sum() == n
    assert sum(f.bins for f in plan) <= 1.03 * (lengths @ counts) / 1024 + 1
