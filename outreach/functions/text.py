"""Text and identifier column expressions.

Every function here takes and returns a ``Column`` and is evaluated JVM-side, so it stays inside
whole-stage code generation. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space and the ideographic space U+3000.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The text values a CSV export reader treats as missing: the empty field plus the 18 spellings
# of "not available" that spreadsheet and dataframe exports write. Matching is exact.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Removes Unicode white space at both ends; inner white space and case are kept."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def normalize_id(c: Column | str) -> Column:
    """Identifier text: stripped of Unicode white space, empty becomes null.

    Digits are not reformatted, so ``007`` and ``7`` stay different keys. Idempotent.
    """
    return F.nullif(strip_white_space(c), F.lit(""))


def null_tokens_to_null(c: Column | str) -> Column:
    """Turns an exact CSV null token (case-sensitive, untrimmed) into a real null."""
    c = _col(c)
    return F.when(c.isin(*CSV_NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def normalize_code(c: Column | str) -> Column:
    """Status-like code text: stripped; empty or a null token becomes null; case is kept."""
    return null_tokens_to_null(normalize_id(c))


def is_present(c: Column | str) -> Column:
    """True when raw text is neither null nor a CSV null token. A lone space is present."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*CSV_NULL_TOKENS)


def is_blank(c: Column | str) -> Column:
    """True when text is null, empty or only Unicode white space. Never null."""
    return F.coalesce(strip_white_space(c) == F.lit(""), F.lit(True))


def composite_key(*parts: Column | str, sep: str = "_") -> Column:
    """Joins key parts with ``sep``; null when any part is null (``concat`` semantics)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p))
    return F.concat(*pieces)


def labels_of_true_rules(rules: list[tuple[Column, str]], sep: str = "・") -> Column:
    """Joins the labels of the rules that hold, in the given order; empty text when none holds.

    ``concat_ws`` skips the nulls that ``when`` yields for false or null rules.
    """
    return F.concat_ws(sep, *[F.when(cond, F.lit(label)) for cond, label in rules])


def contains_any_text(c: Column | str, needles: tuple[str, ...], ignore_case: bool = False) -> Column:
    """True when ``c`` contains any of the plain-text needles; null when ``c`` is null."""
    c = _col(c)
    if ignore_case:
        c = F.lower(c)
        needles = tuple(n.lower() for n in needles)
    hit = F.lit(False)
    for n in needles:
        hit = hit | c.contains(n)
    return hit


def regex_matches(c: Column | str, pattern: str, ignore_case: bool = False) -> Column:
    """Java-regex search (not a full match); null when ``c`` is null."""
    return _col(c).rlike(("(?i)" if ignore_case else "") + pattern)
