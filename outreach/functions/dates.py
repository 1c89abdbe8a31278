"""Date and time column expressions.

All values are naive (``timestamp_ntz``) and the run date is an explicit ``datetime.date``, so no
result depends on the session time zone or on the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from outreach.functions.text import strip_white_space

# ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD``, zero-padded: the purchase export format.
STRICT_TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Y-M-D or Y/M/D (same separator twice), optional `` ``/``T`` time H:MM[:SS[.fraction]],
# optional offset (dropped; the wall time is kept).
MIXED_TIMESTAMP_RE = (
    r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(day: dt.date) -> Column:
    """Midnight of ``day`` as a naive timestamp literal."""
    return F.lit(day).cast("timestamp_ntz")


def parse_timestamp(c: Column | str) -> Column:
    """Parses trimmed text in the one strict export format; anything else is null, never an error.

    Impossible dates such as 2025-02-30 fail the checked cast and give null.
    """
    t = strip_white_space(c)
    return F.when(t.rlike(STRICT_TIMESTAMP_RE), t.try_cast("timestamp_ntz"))


def parse_mixed_timestamp(c: Column | str) -> Column:
    """Parses each value in whichever accepted format it uses (see ``MIXED_TIMESTAMP_RE``).

    The parts are rebuilt into one canonical zero-padded text and cast with ``try_cast``, so an
    impossible date gives null and an offset is dropped with the wall time kept.
    """
    t = strip_white_space(c)

    def g(i: int) -> Column:
        return F.regexp_extract(t, MIXED_TIMESTAMP_RE, i)

    def two(x: Column, default: str = "00") -> Column:
        return F.lpad(F.when(x == "", F.lit(default)).otherwise(x), 2, "0")

    canonical = F.concat(
        g(1), F.lit("-"), two(g(3)), F.lit("-"), two(g(4)), F.lit(" "),
        two(g(5)), F.lit(":"), two(g(6)), F.lit(":"), two(g(7)), g(8),
    )
    return F.when(t.rlike(MIXED_TIMESTAMP_RE), canonical.try_cast("timestamp_ntz"))


def to_day(c: Column | str) -> Column:
    """Calendar date of a naive timestamp, as written."""
    return _col(c).cast("date")


def age_in_days(c: Column | str, as_of: dt.date) -> Column:
    """Signed whole days from the value's calendar date to ``as_of``; null stays null."""
    return F.datediff(F.lit(as_of), to_day(c)).cast("bigint")


def months_before(day: Column | str | dt.date, months: int = 1) -> Column:
    """The same day ``months`` calendar months earlier, clamped to the end of a shorter month."""
    d = F.lit(day) if isinstance(day, dt.date) else _col(day)
    return F.add_months(d, -months)


def days_before(day: Column | str | dt.date, days: int) -> Column:
    d = F.lit(day) if isinstance(day, dt.date) else _col(day)
    return F.date_sub(d, days)


def in_month_window(c: Column | str, as_of: dt.date, months: int = 1) -> Column:
    """True when the timestamp lies in [midnight ``months`` before as_of, midnight of as_of].

    Both ends are inclusive; a null timestamp gives false, never null.
    """
    lo = months_before(as_of, months).cast("timestamp_ntz")
    hi = day_start(as_of)
    return F.coalesce(_col(c).between(lo, hi), F.lit(False))


def age_between(c: Column | str, as_of: dt.date, lower: int | None = None,
                upper: int | None = None) -> Column:
    """True when the age in days lies within the optional inclusive bounds; null age is false."""
    age = age_in_days(c, as_of)
    cond = age.isNotNull()
    if lower is not None:
        cond = cond & (age >= lower)
    if upper is not None:
        cond = cond & (age <= upper)
    return F.coalesce(cond, F.lit(False))
