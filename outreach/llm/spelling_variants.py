"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

Every word gets a terminator and is rotated, so that each of its characters comes last once. Take the
rotations of ``cat``: ``t$ca``, ``at$c``, ``$cat`` and ``cat$``. Without its last character, ``t$ca``
is ``t$c``, which says where a character was skipped and what surrounds it. Words that share such a
prefix differ in that one character, and the word whose whole rotation it is lacks it. Sorted by
prefix, all words near each other stand together, in groups that hold at most one word for each
character of the alphabet and one shorter word. A scan of a group emits one row per word, with its
number of neighbours and its best one, never pairs.

All of it is DataFrame expressions. Counts shrink inside each task before words are shuffled, so a
frequent word or a large group of copies costs no more than others.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outreach.session import materialize

#: Characters of words: ASCII letters and U+00C0 to U+00FF.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A word is a variant of a near word that occurs at least this many times as often.
FORM_RATIO = 2
#: One in so many words of a document loses a letter.
TYPO_RATE = 97
_END = "$"


def with_typos(doc_id: Column, word: Column, rate: int = TYPO_RATE) -> Column:
    """``word``, without one character where a checksum of document and word is divisible by ``rate``.

    Gives a corpus a known share of misspellings, the same on every run.
    """
    checksum = F.crc32(F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("")), word)
                       .cast("binary"))
    at = F.pmod(checksum, F.length(word)).cast("int")
    return F.when(checksum % rate == 0, F.concat(F.substring(word, F.lit(1), at),
                                                 F.substring(word, at + 2, F.length(word)))
                  ).otherwise(word)


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                typo_rate: int | None = None, min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: words of whole texts, A-Z lower-cased, and how often each occurs.

    Words are runs of letters; shorter and rarer ones are left out. Null texts hold no word and a
    null id counts as empty. Repeated rows are counted each time.
    """
    lower = F.translate(F.col(text_col).cast("string"), string.ascii_uppercase,
                        string.ascii_lowercase)
    words = docs.select(F.col(id_col).alias("doc_id"),
                        F.explode(F.split(lower, f"[^{LETTERS}]+")).alias("word"))
    if typo_rate:
        words = words.where(F.length("word") >= min_letters).select(
            with_typos(F.col("doc_id"), F.col("word"), typo_rate).alias("word"))
    return (words.where(F.length("word") >= min_letters).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _rotations(word: Column) -> Column:
    """Prefixes under which a word is found: one per skipped character, and its whole rotations.

    ``longer`` tells whether a character was skipped. Skipping either of two equal neighbours gives
    the same shorter word, so only the last of them has ``counts`` set for it.
    """
    size = F.length(word)

    def around(i: Column, skipped: int) -> Column:
        """What follows the first ``i`` characters and those skipped, the terminator, and those."""
        return F.concat(F.substring(word, i + 1 + skipped, size), F.lit(_END),
                        F.substring(word, F.lit(1), i))

    def skipping(i: Column) -> Column:
        same = F.substring(word, i + 1, F.lit(1)) == F.substring(word, i + 2, F.lit(1))
        return F.struct(around(i, 1).alias("prefix"), F.lit(True).alias("longer"),
                        (~same).alias("counts"))

    def whole(i: Column) -> Column:
        return F.struct(around(i, 0).alias("prefix"), F.lit(False).alias("longer"),
                        F.lit(True).alias("counts"))

    return F.concat(F.transform(F.sequence(F.lit(0), size - 1), skipping),
                    F.transform(F.sequence(F.lit(0), size), whole))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for words with a near one, from distinct ``(word, n)``.

    ``best`` holds the ``n`` and ``word`` of the most frequent near word, of equals the smallest.
    """
    rotated = words.select("word", "n", F.explode(_rotations(F.col("word"))).alias("r")).select(
        "word", "n", "r.*")
    group = Window.partitionBy("prefix")
    order = group.orderBy(F.desc("n"), "word")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))
    scanned = rotated.select(
        "word", "longer", "counts", F.row_number().over(order).alias("rank"),
        F.first(entry).over(order).alias("first"), F.lead(entry).over(order).alias("second"),
        F.count_if("longer").over(whole).alias("longer_words"),
        F.count_if(F.col("longer") & F.col("counts")).over(whole).alias("counted"),
        F.count_if(~F.col("longer")).over(whole).alias("shorter_words"))
    near = F.when(F.col("longer"), F.col("longer_words") - 1
                  + F.when(F.col("counts"), F.col("shorter_words")).otherwise(0)
                  ).otherwise(F.col("counted"))
    best = F.when(F.col("rank") == 1, F.col("second")).otherwise(F.col("first"))
    found = scanned.where(F.col("longer_words") + F.col("shorter_words") > 1).select(
        "word", near.alias("near"), best.alias("best"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.word").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``form`` from each ``word`` ends.

    Forms must not run in circles. Each round doubles the steps taken and is written, so a lost
    executor repeats that round only.
    """
    links = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")),
                        "forms")
    while not links.where("open").isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("open")), "forms")
    return links.select("word", "root")


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Finds the form of each of the distinct ``(word, n)``, and the root its forms lead to.

    A word's form is its most frequent near word, if that occurs at least ``ratio`` times as often.
    Returns ``word``, ``form`` (or null), ``root`` (the word itself without a form), ``n``,
    ``n_near`` and ``form_n``. ``ratio`` must be over 1. No words give no rows.
    """
    is_form = F.col("best.n") >= ratio * F.col("n")
    found = materialize(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.n")).alias("form_n")), "near-words")
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, a known share of them misspelt."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_variants(materialize(count_words(docs, typo_rate=TYPO_RATE), "words"))
