"""Rule-based quality filter: a table of thresholds compiled into one projection.

Counts of words, characters, symbols, stop words and lines are column expressions; the threshold
table turns their ratios into named verdicts. Everything is evaluated per row, so the filter moves
no data and calls no user function.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of characters other than ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of prose, by language. All lists count together, as texts mix languages.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be"),
    "de": ("der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine"),
    "fr": ("le", "la", "les", "de", "des", "du", "et", "est", "que", "dans", "une", "pour"),
    "es": ("el", "los", "las", "y", "en", "por", "con", "para", "del", "un", "se", "no"),
}
#: A text of unknown language is taken for one of these if it has few letters outside ASCII.
_ASCII_BYTES = 1.2


@dataclass(frozen=True)
class Threshold:
    """A text passes when ``numerator / denominator`` lies between ``low`` and ``high``.

    With ``listed`` set, only texts in a language that has a list of stop words can fail.
    """

    name: str
    numerator: str
    denominator: str
    low: float
    high: float
    listed: bool = False


#: Ordinary prose lies well inside these limits.
THRESHOLDS = (
    Threshold("word_length", "word_chars", "n_words", 3.0, 10.0),
    Threshold("symbols_per_word", "n_symbols", "n_words", 0.0, 0.1),
    Threshold("stop_word_share", "n_stop_words", "n_words", 0.03, 0.7, listed=True),
    Threshold("repeated_line_share", "n_dup_lines", "n_lines", 0.0, 0.4),
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_stop_words", "n_lines")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often it is mentioned."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are sorted so that equal ones meet; the window positions that remain then tell how
    many words they cover together.
    """
    window = F.transform(words, lambda w, i: F.struct(
        F.concat_ws(" ", w, F.get(words, i + 1), F.get(words, i + 2)).alias("w"), i.alias("i")))
    whole = F.filter(window, lambda x: x["i"] <= F.size(words) - 3)

    def repeated(ordered: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(ordered, lambda x, j: (
                F.coalesce(F.get(ordered, j - 1)["w"] == x["w"], F.lit(False))
                | F.coalesce(F.get(ordered, j + 1)["w"] == x["w"], F.lit(False)))),
            lambda x: x["i"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, j: F.least(
            F.lit(3), F.coalesce(F.get(at, j + 1) - x, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return _let(F.sort_array(whole), lambda ordered: _let(repeated(ordered), covered))


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def of_lines(lines: Column) -> list[Column]:
        return [(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
                F.size(lines).alias("n_lines")]

    def of_words(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.translate(text, WHITE_SPACE, "")).alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
            _repeat_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*stop_words))).alias("n_stop_words"),
            *of_lines(lines))

    split_words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    written_lines = F.filter(F.split(text, "\n"),
                             lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0)
    return _let(split_words, lambda w: _let(written_lines, lambda x: of_words(w, x)))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  thresholds: Sequence[Threshold] = THRESHOLDS,
                  stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
                  lang_col: str = "lang") -> DataFrame:
    """One row per document: its counts, which rules it fails, and whether it is kept.

    ``base_failed`` marks texts under 50 words or with more than half of their words in repeated
    three-word windows; ``failed`` lists the thresholds missed. A document is kept when neither
    holds. ``lang_col``, if the table has it, tells a text's language; without one, texts written
    mostly in ASCII letters are judged by the stop words. Null and empty texts have no words and fail. Rows are judged one by one: repeated rows
    and ids (null ones too) each get their row.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    every = [w for words in stop_words.values() for w in words]
    lang = F.col(lang_col).cast("string") if lang_col in docs.columns else F.lit(None).cast("string")
    listed = F.coalesce(lang.isin(*stop_words), F.octet_length(text) <= _ASCII_BYTES * F.length(text))
    judged = docs.select(F.col(id_col).alias("doc_id"), _let(
        _counts(text, every), lambda c: _verdict(c, thresholds, listed)).alias("v"))
    return judged.select("doc_id", "v.*")


def _verdict(counts: Column, thresholds: Sequence[Threshold], listed: Column) -> Column:
    """The counts with the rules they fail, as one struct, so that texts are counted once."""
    words, repeats = counts["n_words"], counts["n_repeat_words"]
    base_failed = (words < 50) | (100 * repeats > 50 * words)
    missed = F.filter(F.array(*(
        F.when(((counts[t.numerator] < t.low * counts[t.denominator])
                | (counts[t.numerator] > t.high * counts[t.denominator]))
               & (listed if t.listed else F.lit(True)), F.lit(t.name))
        for t in thresholds)), lambda name: name.isNotNull())
    return _let(missed, lambda failed: F.struct(
        *(counts[c].cast("bigint").alias(c) for c in COUNTS), base_failed.alias("base_failed"),
        failed.alias("failed"), (~base_failed & (F.size(failed) == 0)).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
