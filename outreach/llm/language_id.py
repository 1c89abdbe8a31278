"""Language of whole texts, from a recurrent network that labels every byte.

The network reads word by word, so a word's byte labels are the same wherever it stands. Each task
labels a distinct word once and pools the probabilities of all bytes of a document. Text without
spaces is learned in pieces and read in overlapping ones, side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.llm.batches import Texts, blocks
from outreach.llm.byte_gru import ByteLabeller

#: Bounds of the training sample: labelled documents per language, and words per language.
SAMPLE_DOCUMENTS = 400
SAMPLE_WORDS = 3000
UNDETERMINED = "und"

_REMEMBERED_WORDS = 500_000
_LABELS_AT_ONCE = 1 << 16  # bytes read together
#: Bytes that the network reads in a row. Longer words are read in windows, which overlap so that each
#: byte is labelled where it has so many others on both sides.
_WINDOW = 256
_AROUND = 16
#: Words to learn from; longer ones in pieces.
_WORD = r"[^\x20\x09-\x0D]{1,24}"


def held_out(doc_id: Column) -> Column:
    """Marks the third of documents that is never trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang") -> ByteLabeller | None:
    """Trains on words of at most ``SAMPLE_DOCUMENTS`` labelled documents per language.

    Documents are chosen by a hash of their id. Of their distinct words, the ``SAMPLE_WORDS`` most
    frequent ones per language are used. Rows without text or language are no examples; with no
    example at all there is no model.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(text_col).cast("string").alias("text")).where(
        "text is not null and lang is not null")
    few = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.select("doc_id", "lang").withColumn("n", F.row_number().over(few))
              .where(F.col("n") <= SAMPLE_DOCUMENTS).select("doc_id"))
    common = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    words = (docs.join(F.broadcast(chosen), "doc_id", "left_semi")
             .select("lang", F.explode(F.regexp_extract_all("text", F.lit(_WORD), 0)).alias("word"))
             .groupBy("lang", "word").count()
             .withColumn("n", F.row_number().over(common)).where(F.col("n") <= SAMPLE_WORDS))
    rows = sorted(words.select("lang", "word", "count").collect())
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    total = {lang: sum(r["count"] ** 0.5 for r in rows if r["lang"] == lang) for lang in languages}
    model = ByteLabeller(languages)
    model.train([r["word"].encode() for r in rows], [languages.index(r["lang"]) for r in rows],
                [1000 * r["count"] ** 0.5 / total[r["lang"]] for r in rows])
    return model


class LanguagePooler:
    """Pools byte probabilities over texts, remembering the sums of words it has read."""

    def __init__(self, model: ByteLabeller):
        self._model = model
        self._known: dict[bytes, int] = {}
        self._sums = np.zeros((0, len(model.classes) + 1), np.float32)  # last: 1 if it has a letter

    def _read(self, words: list[bytes]) -> np.ndarray:
        sums = np.zeros((len(words), self._sums.shape[1]), np.float32)
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
            sums[i, -1] = any(map(str.isalpha, word.decode()))
        for length, at in by_length.items():
            if length > _WINDOW:
                for i in at:
                    sums[i, :-1] = self._read_long(np.frombuffer(words[i], np.uint8))
                continue
            some = _LABELS_AT_ONCE // length
            for start in range(0, len(at), some):
                rows = at[start:start + some]
                chars = np.frombuffer(b"".join([words[i] for i in rows]), np.uint8)
                sums[rows, :-1] = self._model.label(chars.reshape(len(rows), -1)).sum(axis=0)
        return sums

    def _read_long(self, word: np.ndarray) -> np.ndarray:
        """Sum of the labels of a word that is longer than a window."""
        last = len(word) - _WINDOW
        starts = np.append(np.arange(0, last, _WINDOW - 2 * _AROUND), last)
        edges = np.concatenate(([0], starts[1:] + _AROUND, [len(word)]))
        total = np.zeros(len(self._model.classes))
        for at in range(0, len(starts), _LABELS_AT_ONCE // _WINDOW):
            some = starts[at:at + _LABELS_AT_ONCE // _WINDOW]
            place = np.arange(_WINDOW)[:, None] + some
            own = (place >= edges[at:at + len(some)]) & (place < edges[at + 1:at + 1 + len(some)])
            total += self._model.label(word[place.T])[own].sum(axis=0)
        return total

    def pool(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean byte probabilities of each text, and whether it has a letter."""
        words = Texts(texts).words()
        codes, distinct = words.distinct()
        used = np.unique(codes)
        if len(self._known) > _REMEMBERED_WORDS:
            self._known, self._sums = {}, self._sums[:0]
        new = [distinct[i] for i in used.tolist() if distinct[i] not in self._known]
        if new:
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._sums = np.concatenate((self._sums, self._read(new)))
        number = np.zeros(len(distinct), np.int64)
        number[used] = [self._known[distinct[i]] for i in used.tolist()]
        running = np.zeros((len(codes) + 1, self._sums.shape[1]))
        np.cumsum(self._sums[number[codes]], axis=0, dtype=np.float64, out=running[1:])
        total = running[words.bounds[1:]] - running[words.bounds[:-1]]
        pooled = total[:, :-1]
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9), total[:, -1] > 0.5


def identify_languages(docs: DataFrame, model: ByteLabeller | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score``, its pooled probability.

    A text without letters (null, empty, digits) is ``und`` with score 0, and so is every text if
    there is no model. Rows are judged one by one, so ids may repeat or be null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooler = LanguagePooler(shared.value) if shared.value else None
        for batch in batches:
            for block in blocks(batch, "text"):
                names, scores = [UNDETERMINED] * len(block), np.zeros(len(block))
                if pooler:
                    pooled, letters = pooler.pool(block.column("text"))
                    best = pooled.argmax(axis=1)
                    names = [shared.value.classes[i] if known else UNDETERMINED
                             for i, known in zip(best.tolist(), letters.tolist())]
                    scores = np.where(letters, pooled[np.arange(len(best)), best], 0.0)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(names, pa.string()),
                     pa.array(np.clip(scores, 0, 1))], ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
            .mapInArrow(identify, "doc_id bigint, lang_pred string, score double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model trained on two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
