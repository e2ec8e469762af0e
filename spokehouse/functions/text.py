"""Text expressions used by validation and reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def length_without_trailing_blanks(c: Column) -> Column:
    """Characters in a text, not counting trailing spaces (a varchar(n) rule)."""
    return F.length(F.rtrim(c))


def too_long(c: Column, max_len: int) -> Column:
    """True for a non-NULL text longer than ``max_len`` characters, trailing blanks not counted."""
    return c.isNotNull() & (length_without_trailing_blanks(c) > F.lit(max_len))


def as_key_text(c: Column, dtype: T.DataType) -> Column:
    """A key value shown as text; integers in plain decimal."""
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")
