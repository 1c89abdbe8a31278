"""Exact duplicates, near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from outreach.llm import exact_dedup, simhash_dedup, substring_dedup
from outreach.llm.components import connected_components


def groups(links) -> dict[int, int]:
    """Smallest member of each node's component."""
    leader: dict[int, int] = {}

    def of(x: int) -> int:
        while leader.setdefault(x, x) != x:
            x = leader[x]
        return x

    for a, b in links:
        a, b = of(a), of(b)
        leader[max(a, b)] = min(a, b)
    return {x: of(x) for x in leader}


@pytest.mark.parametrize("key", [F.xxhash64, lambda text: F.length(text).cast("bigint")])
def test_exact_duplicates(spark, odd_docs, odd_texts, no_docs, key):
    """Also with a key on which many different texts collide."""
    rows = exact_dedup.find_exact_duplicates(odd_docs, key=key, bucket_entries=8).collect()
    texts = [t or "" for t in odd_texts]
    last = {t: 3 * i for i, t in enumerate(texts)}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == {
        3 * i: (last[t], texts.count(t), last[t] == 3 * i, hashlib.sha256(t.encode()).hexdigest())
        for i, t in enumerate(texts)}
    assert len(rows) == len(texts)
    assert exact_dedup.find_exact_duplicates(no_docs).count() == 0


def test_a_batch_is_compared_with_earlier_ones(spark, odd_docs, odd_texts):
    """Copies across batches, also of texts that share a key; some are merged before they move."""
    later = spark.createDataFrame([(5000 + i, t) for i, t in enumerate(odd_texts[::3])] + [(7, "new")] * 3,
                                  "doc_id long, text string")
    length = {"key": lambda text: F.length(text).cast("bigint"), "bucket_entries": 2, "hot_documents": 2}
    index, _ = exact_dedup.build_index(odd_docs, **length)
    rows = exact_dedup.find_exact_duplicates(later, **length, earlier=index).collect()
    texts = [t or "" for t in odd_texts]
    added = [t or "" for t in odd_texts[::3]]
    last = {t: 3 * i for i, t in enumerate(texts)} | {t: 5000 + i for i, t in enumerate(added)}
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in rows) == sorted(
        [(5000 + i, last[t], texts.count(t) + added.count(t)) for i, t in enumerate(added)]
        + [(7, 7, 3)] * 3)


@pytest.mark.parametrize("spread", [1, 1 << 47])
def test_overfull_slots_are_split_until_keys_differ(spark, spread):
    """Keys that share their first 16 bits."""
    keys = spark.range(100).select((F.col("id") * spread).alias("key"))
    directory = exact_dedup.build_directory(keys, bucket_entries=5)
    buckets = exact_dedup._with_buckets(keys, directory).groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
    assert directory.count() == 1 << 16 and all(r.n <= 5 for r in buckets)
    ranges = sorted((r.low, r.high) for r in buckets)
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_directory_doubles_only_where_buckets_are_full():
    entries = {0: 100, 1: 3, 2: 4, 3: 4, 15: 9}
    buckets = exact_dedup.grow_directory(entries, bucket_entries=10, max_depth=4)
    assert buckets == [(0, 0), (1, 1), (2, 3), (4, 7), (8, 15)]
    assert exact_dedup.grow_directory({}, max_depth=4) == [(0, 15)]


def test_connected_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(7, 7)] + [
        (100 + rng.randint(0, 80), 100 + rng.randint(0, 80)) for _ in range(60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {x: g for x, g in groups(links).items() if x != g}


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tree_size", [4, 16_384])
def test_near_duplicates(spark, odd_docs, odd_texts, no_docs, tree_size):
    """A tiny tree size deals crowded shards out in chunks."""
    base = [f"word{i}" for i in range(300)]
    near = [" ".join(base[:i] + ["other"] + base[i:]) for i in range(0, 300, 12)]
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(9000 + i, t) for i, t in enumerate(near)], "doc_id long, text string"))
    texts = {3 * i: t for i, t in enumerate(odd_texts)} | {9000 + i: t for i, t in enumerate(near)}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = groups([(a, b) for a in prints for b in prints
                   if a <= b and (prints[a] ^ prints[b]).bit_count() <= 4])
    rows = simhash_dedup.find_near_duplicates(docs, tree_size=tree_size).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == want
    assert simhash_dedup.find_near_duplicates(no_docs).count() == 0


def without_repeats(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = {}
    for doc, w in words.items():
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1
                for j in range(i, i + window)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        out[doc] = (len(w), len(gone), kept)
    return out


@pytest.mark.parametrize("window, bits", [(5, 16), (2, 20), (1, 16)])
def test_repeated_passages(spark, odd_docs, odd_texts, no_docs, window, bits):
    """A small sketch mistakes many windows for repeated; the exact step must clear them."""
    rng = random.Random(window)
    drawn = {9000 + i: " ".join(rng.choice("abcd") for _ in range(rng.choice([0, 4, 9, 40])))
             for i in range(60)}
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame(list(drawn.items()), "doc_id long, text string"))
    texts = {3 * i: t for i, t in enumerate(odd_texts)} | drawn
    rows = substring_dedup.remove_repeated_passages(docs, window=window, sketch_bits=bits).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == without_repeats(
        texts, window)
    assert substring_dedup.remove_repeated_passages(no_docs, sketch_bits=16).count() == 0


def test_repeated_passages_with_missing_and_repeated_ids(spark):
    shared, own = " ".join(f"s{i}" for i in range(9)), " ".join(f"o{i}" for i in range(300))
    start = " ".join(own.split()[:100])
    rows = [(None, own), (None, f"x {shared}"), (1, f"{shared} y"), (1, start), (1, None)]
    found = substring_dedup.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), window=9, sketch_bits=16).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [
        (0, 10, 9), (0, 300, 100), (1, 0, 0), (1, 10, 9), (1, 100, 100)]


def test_sketch_lets_few_unique_windows_through(spark):
    """One anchor for ten cells, and no window repeats."""
    window, bits = 35, 17
    texts = [" ".join(f"w{doc}x{i}" for i in range(2500)) for doc in range(50)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    windows = substring_dedup.Windows(pa.array(texts), window)
    cells_per_anchor = (1 << bits) / len(windows.anchors()[1])
    assert 8 < cells_per_anchor < 20
    sketch = np.frombuffer(substring_dedup.sketch_windows(docs, window, bits).value, np.uint8)
    passed = substring_dedup._estimated_repeated(windows, sketch, bits)
    assert len(passed) < 0.02 * windows.starts.sum()
