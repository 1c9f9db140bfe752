"""Column expressions shared by the operators.  All are native Spark
expressions, so they run inside whole-stage code generation."""

from tillsift.functions.values import (
    SENTINELS,
    clean_value,
    is_missing,
    is_sentinel_text,
    label_key,
    strip_spaces,
)
from tillsift.functions.numbers import (
    AMOUNT,
    WORK_DECIMAL,
    is_decimal_text,
    parse_decimal,
    round_quantity,
    to_cents,
)
from tillsift.functions.dates import (
    MDY_PATTERN,
    month_name,
    parse_date_formats,
    parse_mdy,
    utc_day,
    weekday_name,
)

__all__ = [
    "SENTINELS", "clean_value", "is_missing", "is_sentinel_text", "label_key", "strip_spaces",
    "AMOUNT", "WORK_DECIMAL", "is_decimal_text", "parse_decimal",
    "round_quantity", "to_cents",
    "MDY_PATTERN", "month_name", "parse_date_formats", "parse_mdy", "utc_day", "weekday_name",
]
