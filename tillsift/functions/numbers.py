"""Numbers held as text: validation, decimal parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Published money type and the wider type used while repairing.
AMOUNT = DecimalType(10, 2)
WORK_DECIMAL = DecimalType(28, 8)

DECIMAL_TEXT = r"\A[0-9]+(\.[0-9]+)?\z"
WHOLE_TEXT = r"\A[0-9]+(\.0+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: str | Column) -> Column:
    """Digits with an optional point and digits; no sign, exponent or spaces."""
    return _col(c).rlike(DECIMAL_TEXT)


def parse_decimal(c: str | Column, dtype: DecimalType = WORK_DECIMAL) -> Column:
    """The number a decimal text spells, or NULL for anything else or an overflow.

    Digits past the type's scale are cut off, not rounded: rounding half up to
    fewer digits later then gives what rounding the text itself would.
    """
    v = _col(c)
    kept = F.regexp_extract(v, rf"\A[0-9]+(?:\.[0-9]{{1,{dtype.scale}}})?", 0)
    return F.when(is_decimal_text(v), kept.try_cast(dtype))


def round_quantity(c: str | Column) -> Column:
    return F.round(_col(c), 0).try_cast("int")


def to_cents(c: str | Column) -> Column:
    """Round half up to cents and narrow to the published money type."""
    return F.round(_col(c), 2).try_cast(AMOUNT)
