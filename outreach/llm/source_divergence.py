"""Audits how far the sources of a corpus differ in their use of words, language by language.

Two sources are compared by the difference of their smoothed term frequencies, summed over all terms
of the language. A frequency depends only on how often the source uses the term, and few such counts
are distinct. So the terms are laid out as an indicator matrix with one column for each (source,
count level). Its transpose times itself holds, for each two sources, the joint table: how many terms
have this level here and that level there. Each cell is priced once, whatever number of terms it
stands for. The products are taken over blocks of terms and of sources. Their entries are whole
numbers below 2**24, so they are exact, and priced blocks add up in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.llm.batches import Texts, blocks
from outreach.session import materialize

#: A term is kept in a language if at least this many of its documents hold it.
MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Frequencies are whole numbers of this part, with so many occurrences added to each term.
SCALE = 1_000_000_000
ADDED = 5

_TERMS_AT_ONCE = 64
_COLUMNS_AT_ONCE = 2048
#: Bytes that part terms: all of ASCII but its letters.
_APART = np.zeros(256, bool)
_APART[[*range(65), *range(91, 97), *range(123, 128)]] = True


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys and the sum of each value array over equal ones."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], *(np.add.reduceat(v[order], first) for v in values)


def _count_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents per (lang, source, term), and per (lang, source) with no term."""
    langs, sources = (block.column(c).dictionary_encode() for c in ("lang", "source"))
    group = (langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary)
             + sources.indices.to_numpy())
    words = Texts(block.column("text")).lower().words(_APART)
    codes, terms = words.distinct()
    terms.append(b"")  # stands for the group itself
    doc = np.repeat(np.arange(len(block)), np.diff(words.bounds))
    pairs, n = np.unique(doc * len(terms) + codes, return_counts=True)
    doc, codes = np.divmod(np.concatenate((pairs, np.arange(1, len(block) + 1) * len(terms) - 1)),
                           len(terms))
    n = np.concatenate((n, np.zeros(len(block), np.int64)))
    keys, n, docs = _sums(group[doc] * len(terms) + codes, n, np.ones(len(n), np.int64))
    group, codes = np.divmod(keys, len(terms))
    lang, source = np.divmod(group, len(sources.dictionary))
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
         pa.array(terms, pa.binary()).cast(pa.string()).take(pa.array(codes)),
         pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: a term's occurrences and documents in each group.

    Terms are runs of ASCII letters and other characters outside ASCII, with A-Z lower-cased. Each
    group also has a row for the empty term, with no occurrence. Nulls count as empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_count_block, blocks(batch, "text"))

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                          for c in ("text", "lang", "source")))
    return texts.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def prices(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + SCALE * (counts + ADDED) // total``, exact for totals up to 9 * 10**15."""
    price, rest = np.divmod(counts + ADDED, total)
    for _ in range(3):  # three decimal places a time keep products within 64 bits
        digits, rest = np.divmod(rest * 1000, total)
        price = price * 1000 + digits
    return price + 1


def _price(count: Column, total: Column) -> Column:
    """The same as an expression."""
    share = (count + ADDED).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", share, total.cast("decimal(28,0)")) + 1


def divergences(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Price differences of each two sources, summed over some terms.

    ``counts`` has a row per term and a column per source; ``totals`` has each source's divisor.
    """
    sources = counts.shape[1]
    result = np.zeros((sources, sources), np.int64)
    for at in range(0, len(counts), _TERMS_AT_ONCE):
        some = counts[at:at + _TERMS_AT_ONCE]
        width = max(1, _COLUMNS_AT_ONCE // len(some))
        tables = []
        for left in range(0, sources, width):
            levels, of = zip(*(np.unique(column, return_inverse=True)
                               for column in some.T[left:left + width]))
            first = np.cumsum([0, *map(len, levels)])
            indicator = np.zeros((len(some), first[-1]), np.float32)
            for start, level in zip(first, of):
                indicator[np.arange(len(some)), start + level] = 1
            price = np.concatenate([prices(n, t) for n, t in zip(levels, totals[left:])])
            tables.append((slice(left, left + width), first[:-1], indicator, price))
        for i, (rows, row_first, left, left_price) in enumerate(tables):
            for columns, column_first, right, right_price in tables[i:]:
                joint = (left.T @ right).astype(np.int64)
                joint *= np.abs(left_price[:, None] - right_price)
                part = np.add.reduceat(np.add.reduceat(joint, row_first, 0), column_first, 1)
                result[rows, columns] += part
                if rows != columns:
                    result[columns, rows] += part.T
    return result


def _source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for each two different sources of a language.

    The list of groups is collected: the result has a row for each two of them, so it is small
    beside it. Terms are dealt out evenly and sorted by frequency, so that neighbours share levels.
    """
    spark = kept.sparkSession
    totals: dict[str, dict[str, int]] = {}
    for r in groups.orderBy("lang", "source").collect():
        totals.setdefault(r["lang"], {})[r["source"]] = r["total"]
    shared = spark.sparkContext.broadcast(totals)

    def rows(lang: str, sums: np.ndarray) -> pa.RecordBatch:
        names = pa.array(shared.value[lang], pa.string())
        left, right = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(left), pa.string()), names.take(pa.array(left)),
             names.take(pa.array(right)), pa.array(sums[left, right])],
            ["lang", "source", "item", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, sums = None, None
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, name in enumerate(langs.dictionary.to_pylist()):
                of_lang = batch.filter(pc.equal(langs.indices, code)).column("per_source")
                sources = shared.value[name]
                counts = np.zeros((len(of_lang), len(sources)), np.int64)
                entries = of_lang.flatten()
                counts[np.repeat(np.arange(len(of_lang)), pc.list_value_length(of_lang)),
                       pc.index_in(entries.field("source"), pa.array(sources, pa.string()))
                       ] = entries.field("n")
                if lang not in (None, name):
                    yield rows(lang, sums)
                if lang != name:
                    lang, sums = name, 0
                sums = sums + divergences(counts, np.array([*sources.values()]))
        if lang is not None:
            yield rows(lang, sums)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = kept.select("lang", "term", "n", "per_source").repartition(tasks, "lang", "term")
    found = dealt.sortWithinPartitions("lang", "n").mapInArrow(
        run, "lang string, source string, item string, value bigint")
    # Languages without a kept term have pairs too, all of them equal.
    none = groups.where("total = 0").select("lang", "source")
    none = none.join(none.withColumnRenamed("source", "item"), "lang").where("source <> item")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).union(
        none.withColumn("value", F.lit(0).cast("bigint")))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                  top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source is from the others of its language, and the terms it uses most above it.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``,
    ``item`` is another source and ``value`` the summed difference of frequencies. In part ``term``,
    ``item`` is one of the ``top_terms`` terms whose frequency is most above that of the language,
    and ``value`` by how much. Every group of a language and a source is covered, also one without
    terms. Null columns count as empty text; repeated rows count each time.
    """
    counts = materialize(count_terms(docs), "term-counts")
    kept = materialize(
        counts.where("term <> ''").groupBy("lang", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"),
             F.collect_list(F.struct("source", "n")).alias("per_source"))
        .where(F.col("docs") >= min_documents), "kept-terms")
    used = kept.select("lang", "term", F.col("n").alias("lang_n"),
                       F.explode("per_source").alias("own")).select("*", "own.source", "own.n")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"),
                                     (ADDED * F.count(F.lit(1))).alias("added"))
    groups = materialize(
        counts.where("term = ''").select("lang", "source")
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", F.coalesce(F.col("n") + F.col("added"), "added", F.lit(0))
                .alias("total"), (F.col("lang_total") + F.col("added")).alias("lang_total")),
        "groups")

    value = _price(F.col("n"), F.col("total")) - _price(F.col("lang_n"), F.col("lang_total"))
    terms = used.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        value.alias("value")).where("value > 0")
    pairs = _source_pairs(kept, groups).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).union(
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
