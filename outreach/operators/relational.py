"""Relational operators with the exact semantics the outreach run needs.

They are thin compositions of DataFrame operations, written so that Catalyst sees one
declarative plan: no actions, no driver-side loops over rows, no Python per row.

Skew: any key may hold a large share of all rows (one busy rep account sends a tenth of all
chats). Per-key figures are therefore computed with ``groupBy``, whose partial aggregation
collapses a hot key inside each map task before the shuffle, and attached with an equi-join,
which adaptive execution either broadcasts (small side, size known at runtime) or splits when
a partition is skewed. Whole groups are never gathered into one task; the only per-group
collections (``ordered_string_agg``) are bounded by a top-k limit applied first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Column names that spreadsheets and blank CSV headers leave behind.
JUNK_COLUMN_RE = re.compile(r"^Unnamed:|^Column\s+\d+$|^_c\d+$")


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


# --- projections ---------------------------------------------------------------------------

def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keeps the mapping's columns in its order, renamed to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_if_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drops the named columns that exist (exact, case-sensitive); others are ignored."""
    present = set(df.columns)
    drop = [n for n in names if n in present]
    return df.select(*[F.col(c) for c in df.columns if c not in drop]) if drop else df


def junk_columns(columns: Iterable[str]) -> list[str]:
    return [c for c in columns if JUNK_COLUMN_RE.search(c)]


def drop_junk_columns(df: DataFrame) -> DataFrame:
    """Drops ``Unnamed: …`` columns and names that fully match ``Column <n>`` or ``_c<n>``."""
    junk = set(junk_columns(df.columns))
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in junk])


def move_column_last(df: DataFrame, name: str) -> DataFrame:
    others = [F.col(f"`{c}`") for c in df.columns if c != name]
    return df.select(*others, F.col(f"`{name}`"))


def masked_assign(df: DataFrame, derived: dict[str, Column], mask: Column,
                  overrides: dict[str, Column]) -> DataFrame:
    """Adds ``derived`` columns on every row, then replaces ``overrides`` where ``mask`` holds.

    A null mask counts as false.
    """
    out = df.withColumns(derived)
    hit = F.coalesce(mask, F.lit(False))
    return out.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in overrides.items()})


# --- joins ---------------------------------------------------------------------------------

def existence_flag(df: DataFrame, keys: DataFrame, on: str | Sequence[str],
                   flag: str) -> DataFrame:
    """Adds a never-null boolean telling whether the row's key occurs in ``keys``.

    ``keys`` is reduced to distinct keys first, so the row count of ``df`` never changes.
    """
    on = _cols(on)
    marks = keys.select(*on).dropna().distinct().withColumn(flag, F.lit(True))
    joined = df.join(marks, on, "left")
    ordered = [F.col(c) for c in df.columns]
    return joined.select(*ordered, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def attach_key_count(df: DataFrame, key: str, name: str) -> DataFrame:
    """Puts on every row the number of rows sharing its non-null ``key``; null key gives null.

    Computed as an aggregate joined back rather than a window over the key, so a hot key is
    pre-aggregated map-side instead of being sorted into one task.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, key, "left").select(*[F.col(c) for c in df.columns], F.col(name))


# --- aggregations --------------------------------------------------------------------------

def last_non_null(value: Column | str, order: Column | str, valid: Column | None = None) -> Column:
    """Aggregate: the value on the row with the highest ``order`` among rows where it is valid.

    ``max_by`` ignores rows whose ordering is null, so invalid values are masked through it.
    """
    value = F.col(value) if isinstance(value, str) else value
    order = F.col(order) if isinstance(order, str) else order
    valid = value.isNotNull() if valid is None else valid
    return F.max_by(value, F.when(valid, order))


def first_by_order(value: Column | str, order: Column | str) -> Column:
    """Aggregate: the value on the row with the lowest ``order``, even when that value is null."""
    return F.min_by(value, order)


def dedupe_keep_first(df: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """One row per ``key`` (null forms its own group): ``values`` of the row with lowest ``order``.

    A ``groupBy`` with ``min_by`` instead of ``row_number`` over a window: partial aggregation
    keeps a hot key from landing whole in one task.
    """
    first = F.min_by(F.struct(*[F.col(v) for v in values], F.col(order).alias("__o")), order)
    return (df.groupBy(key).agg(first.alias("__first"))
            .select(key, *[F.col(f"__first.{v}").alias(v) for v in values],
                    F.col("__first.__o").alias(order)))


def top_k_per_group(df: DataFrame, key: str | Sequence[str], order: Sequence[Column], k: int,
                    rank: str) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank``.

    ``row_number() <= k`` plans as a partial ``WindowGroupLimit`` before the shuffle, so each
    map task sends at most k rows per group.
    """
    w = Window.partitionBy(*_cols(key)).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w).cast("bigint"))
            .where(F.col(rank) <= k))


def ordered_string_agg(df: DataFrame, key: str | Sequence[str], rank: str,
                       fields: dict[str, str], sep: str = ", ") -> DataFrame:
    """Per key, joins each field's values in ``rank`` order into one text, lists aligned.

    Only for groups already bounded by a top-k limit: ``collect_list`` holds the group.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("__r"),
                                                 *[F.col(src).alias(src) for src in fields])))
    agg = df.groupBy(*_cols(key)).agg(items.alias("__items"))
    def field_of(name: str):
        return lambda x: x[name].cast("string")

    out = [F.array_join(F.transform(F.col("__items"), field_of(src)), sep).alias(dst)
           for src, dst in fields.items()]
    return agg.select(*_cols(key), *out)


# --- set operations ------------------------------------------------------------------------

def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; columns missing from a frame become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
