"""The audit of sources against plain whole-number arithmetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from outreach.llm import source_divergence as sd


def plain_audit(docs, min_documents, top_terms) -> set[tuple]:
    counts, holding = {}, {}
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in terms]
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        holding.setdefault(lang, Counter()).update(set(terms))
    rows = set()
    for lang, groups in counts.items():
        kept = [t for t, n in holding[lang].items() if n >= min_documents]
        whole = sum(groups.values(), Counter())

        def p(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 5) // total for t in kept}

        price, q = {s: p(c) for s, c in groups.items()}, p(whole)
        for s, own in price.items():
            pairs = [(sum(abs(own[t] - other[t]) for t in kept), o)
                     for o, other in price.items() if o != s]
            terms = [(own[t] - q[t], t) for t in kept if groups[s][t] and own[t] > q[t]]
            for part, found, limit in ("pair", pairs, None), ("term", terms, top_terms):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows |= {(lang, s, part, item, value, i + 1)
                         for i, (value, item) in enumerate(found[:limit])}
    return rows


@pytest.fixture(scope="module")
def sourced_docs():
    """Made-up documents: a source that holds a third of them, nulls, and a language without terms."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdeé" for b in "xyzÄß漢"]
    docs = [(" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 60))),
             rng.choice(["en", "de", None]), rng.choice(["s0"] * 4 + [f"s{i}" for i in range(8)] + [None]))
            for _ in range(300)]
    return docs + docs[:30] + [("1 2, 3!", "xx", "a"), (None, "xx", "b"), ("", "xx", "c"),
                               ("AX Ax-ax_AÄ", "en", "s1"), (None, None, None)]


@pytest.mark.parametrize("min_documents, top_terms", [(1, 3), (30, 50), (60, 50)])
def test_audit(spark, sourced_docs, min_documents, top_terms):
    docs = spark.createDataFrame(sourced_docs, "text string, lang string, source string").withColumn(
        "term", F.lit(1)).repartition(5)
    rows = sd.audit_sources(docs, min_documents, top_terms).collect()
    want = plain_audit(sourced_docs, min_documents, top_terms)
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_no_documents(spark, no_docs):
    assert sd.audit_sources(no_docs.withColumn("source", F.lit("a"))).count() == 0


def test_blocks_of_sources_add_up():
    """More sources and terms than one block holds."""
    rng = np.random.default_rng(2)
    counts = rng.geometric(0.1, (150, 90)) * rng.integers(0, 2, (150, 90))
    totals = counts.sum(0) + sd.ADDED * len(counts)
    price = np.array([[1 + sd.SCALE * (int(n) + sd.ADDED) // int(t) for n, t in zip(row, totals)]
                      for row in counts])
    assert (sd.divergences(counts, totals)
            == np.abs(price[:, :, None] - price[:, None, :]).sum(0)).all()


def test_prices_of_huge_counts_are_exact():
    totals = [10**15 + 7, 9 * 10**15]
    for total in totals:
        counts = np.array([0, 1, total // 3, total - 5])
        assert sd.prices(counts, total).tolist() == [
            1 + sd.SCALE * (n + 5) // total for n in counts.tolist()]
