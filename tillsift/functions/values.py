"""Text cells: trimming, sentinels and label keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The texts that stand for a missing cell, compared after lower-casing.
SENTINELS = ("", "error", "unknown")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def is_sentinel_text(c: str | Column, tokens: Iterable[str] = SENTINELS) -> Column:
    """True when the cell's lower-case form is one of ``tokens`` (NULL for NULL)."""
    return F.lower(_col(c)).isin(list(tokens))


def is_missing(c: str | Column, tokens: Iterable[str] = SENTINELS, trim: bool = True) -> Column:
    """True when the cell is NULL or, after optional trimming, a sentinel."""
    v = strip_spaces(c) if trim else _col(c)
    return v.isNull() | is_sentinel_text(v, tokens)


def clean_value(c: str | Column, tokens: Iterable[str] = SENTINELS) -> Column:
    """NULL for a sentinel or NULL, otherwise the cell unchanged.  It does not trim."""
    v = _col(c)
    return F.when(~is_sentinel_text(v, tokens), v)


def label_key(c: str | Column) -> Column:
    """Join key for matching labels regardless of case and outer spaces."""
    return F.lower(strip_spaces(c))
