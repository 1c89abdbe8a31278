"""Near-duplicates by SimHash: documents whose fingerprints differ in a few bits are linked.

Equal fingerprints are merged first, so copies cost nothing later. With a maximum distance of r
bits, a fingerprint is cut into r + 2 blocks; two linked fingerprints agree in at least two of
them. Each pair of blocks with its bits names a shard, and a BK-tree per shard finds the links
inside it, so no link is lost and no fingerprint meets the whole corpus. A shard's tree is built
in the task that its fingerprints are sent to: fingerprints grow with the corpus, so the trees are
not copied to every task. Crowded shards are dealt out as pairs of chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.llm.bk_tree import BKForest, Groups
from outreach.llm.components import connected_components
from outreach.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
_SEED = 42
_VOTES_AT_ONCE = 1 << 16

#: Fingerprints that one tree holds at most; a larger shard is dealt out in chunks of this size.
TREE_SIZE = 16_384
_SEARCH_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set when over half of the shingles' hashes have it set.

    Letters A-Z are lower-cased; shingles are runs of words joined by one space, repeats included.
    A shorter text is one shingle; a text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    shingles = max(1, len(words) - shingle_words + 1)
    starts, ends = (ends - sizes)[:shingles], ends[-shingles:]
    votes = np.zeros(64, np.int64)
    for at in range(0, shingles, _VOTES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in zip(
            starts[at:at + _VOTES_AT_ONCE].tolist(), ends[at:at + _VOTES_AT_ONCE].tolist())],
            "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a signed 64-bit number."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)],
                              np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
            .mapInArrow(of, "doc_id bigint, fingerprint bigint"))


def _shards(max_bits: int) -> Column:
    """The shards of a fingerprint: each pair of blocks with its bits."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(cuts, cuts[1:])]
    signed = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(masks, 2)]
    return F.array(*(F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(
        F.lit(mask)).alias("bits")) for i, mask in enumerate(signed)))


def _link_chunks(max_bits: int):
    """Links inside each shard of a task's rows, as (fingerprint, leader of its group).

    Rows are sorted by shard. ``side`` 0 marks fingerprints that build the tree and search it, 1
    those that only search it.
    """
    def shard_links(shard: np.ndarray, values: np.ndarray, side: np.ndarray):
        order = np.lexsort((values, side, shard))
        shard, values, side = shard[order], values[order], side[order]
        builds = side == 0
        forest = BKForest(shard[builds], values[builds])
        first = np.searchsorted(shard[builds], shard)
        has_tree = first < builds.sum()
        has_tree[has_tree] = shard[builds][first[has_tree]] == shard[has_tree]
        number = np.flatnonzero(builds)
        groups = Groups(len(values))
        size = np.searchsorted(shard[builds], shard, side="right") - first
        asking = np.flatnonzero(has_tree & ((size > 1) | ~builds))
        total = np.cumsum(size[asking])
        at = 0
        while at < len(asking):  # so many searches at once that their levels fit in memory
            before = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, before + _SEARCH_AT_ONCE, "right")))
            some = asking[at:stop]
            for asked, node in forest.search(values[some], first[some], max_bits):
                groups.join(some[asked], number[node])
            at = stop
        linked = np.flatnonzero(groups.leader != np.arange(len(values)))
        return values[linked], values[groups.leader[linked]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        rows = 0

        def flush(keep_last: bool):
            nonlocal held, rows
            shard, values, side = (np.concatenate(x) for x in zip(*held))
            cut = int(np.searchsorted(shard, shard[-1])) if keep_last else len(shard)
            a, b = shard_links(shard[:cut], values[:cut], side[:cut])
            held = [(shard[cut:], values[cut:], side[cut:])]
            rows = len(shard) - cut
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                held.append((batch.column(0).to_numpy(),
                             batch.column(1).to_numpy().view(np.uint64),
                             batch.column(2).to_numpy()))
                rows += batch.num_rows
                if rows > 16 * TREE_SIZE:
                    yield flush(keep_last=True)
        if rows:
            yield flush(keep_last=False)

    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS,
                      tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` bits apart."""
    placed = distinct.select("fingerprint", F.explode(_shards(max_bits)).alias("s")).select(
        F.xxhash64("s.blocks", "s.bits").alias("shard"), "fingerprint")
    crowded = materialize(placed.groupBy("shard").count().where(F.col("count") > tree_size)
                          .select("shard", F.ceil(F.col("count") / tree_size).alias("chunks")),
                          "crowded-shards")
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("chunks", F.lit(1)))
    # Chunk i builds the trees (i, i), (i, i + 1), ... and searches the trees (0, i) ... (i, i).
    cells = F.transform(F.sequence(F.lit(0).cast("bigint"), F.coalesce("chunks", F.lit(1)) - 1),
                        lambda other: F.struct(
                            F.least(own, other).alias("tree"), F.greatest(own, other).alias("by"),
                            F.when(own <= other, 0).otherwise(1).alias("side")))
    dealt = (placed.join(crowded, "shard", "left")
             .select("shard", "fingerprint", F.explode(cells).alias("c"))
             .select(F.when((F.col("c.tree") == 0) & (F.col("c.by") == 0), F.col("shard"))
                     .otherwise(F.xxhash64("shard", "c.tree", "c.by")).alias("shard"),
                     "fingerprint", F.col("c.side").alias("side")))
    return (dealt.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(_link_chunks(max_bits), "a bigint, b bigint"))


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         tree_size: int = TREE_SIZE) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; the component id
    is the smallest id reachable over links, the document's own included. Texts without words
    (null, empty) share fingerprint zero and are linked like any other. Ids must be whole numbers;
    a row without one takes part and gets its component's smallest id, or null if there is none.
    """
    printed = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    smallest = materialize(
        printed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct")
    roots = connected_components(fingerprint_links(smallest, max_bits, tree_size))
    placed = smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = materialize(placed.select("fingerprint", "smallest", F.coalesce(
        "root", "fingerprint").alias("root")), "components")
    named = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    by_print = placed.join(named, "root").select("fingerprint", "component_id")
    return printed.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return find_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
