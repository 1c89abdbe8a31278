"""Rendering of typed rows as export text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def render_column(name: str, dtype: T.DataType) -> Column:
    """One column as export text: null is empty, integers have no fraction, booleans are
    ``True``/``False``, dates ``YYYY-MM-DD`` and timestamps ``YYYY-MM-DD HH:MM:SS``."""
    c = F.col(name)
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.TimestampNTZType):
        # Not date_format: it passes through the session's time zone, where the hour may not exist.
        text = F.substring(c.cast("string"), 1, 19)
    elif isinstance(dtype, T.TimestampType):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("")).alias(name)


def render_as_text(df: DataFrame) -> DataFrame:
    """Every column of ``df`` as text, names and order unchanged."""
    return df.select(*[render_column(f.name, f.dataType) for f in df.schema.fields])
