"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from outreach.llm import spelling_variants as sv


def plain_words(docs, rate) -> Counter:
    found = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if rate and h % rate == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            found[run] += 1
    return Counter({w: n for w, n in found.items() if len(w) >= 5 and n >= 3})


def shortened(word: str) -> set[str]:
    return {word[:i] + word[i + 1:] for i in range(len(word))}


def are_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return abs(len(a) - len(b)) == 1 and min(a, b, key=len) in shortened(max(a, b, key=len))


def plain_variants(words: dict[str, int]) -> set[tuple]:
    forms, rows = {}, []
    for word, n in words.items():
        near = [w for w in words if are_near(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
        rows.append((word, n, len(near)))
    def root(word):
        return root(forms[word]) if forms[word] else word
    return {(w, forms[w], root(w), n, near, words.get(forms[w])) for w, n, near in rows}


@pytest.mark.parametrize("rate", [None, 3, 97])
def test_words_of_texts(spark, odd_docs, odd_texts, no_docs, rate):
    extra = [(None, "Straße STRASSE naïve ÀÉ×÷éàü " * 3), (7, "hello-world_hello2WORLD\nhello " * 3),
             (7, "hello-world_hello2WORLD\nhello " * 3)]
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame(extra, "doc_id long, text string"))
    plain = [(3 * i, t) for i, t in enumerate(odd_texts)] + extra
    assert {r.word: r.n for r in sv.count_words(docs, typo_rate=rate).collect()} == plain_words(
        plain, rate)
    assert sv.count_words(no_docs, typo_rate=rate).count() == 0


def test_variants_equal_a_full_comparison(spark):
    """Few letters, so that words repeat letters and have many neighbours."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.choice([3, 4, 9, 30, 90])
             for _ in range(500)} | {"aaaaa": 3, "aaaa": 6, "aaa": 12, "aa": 24, "a": 48, "xyzzyx": 5}
    rows = sv.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert rows.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = rows.collect()
    assert len(found) == len(words) and {tuple(r) for r in found} == plain_variants(words)


def test_no_words(spark, no_docs):
    assert sv.group_variants(sv.count_words(no_docs)).count() == 0


def test_variants_of_documents(spark, tmp_path):
    """Whole texts with repeated rows and a word that makes up most of them."""
    texts = [(i, "common " * 50 + f"comon rarely{'abc'[i % 3]}") for i in range(12)] * 2 + [(None, None)]
    spark.createDataFrame(texts, "doc_id long, text string").withColumn("word", F.lit("x")).write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {tuple(r) for r in sv.document_spellings(spark, str(tmp_path)).collect()}
    assert rows == plain_variants(plain_words(texts, 97))
