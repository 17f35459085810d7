"""Column expressions shared by the operators."""

from shelfwise.functions.columns import (
    blank_to_null,
    normalize_brand,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_integer,
    ratio,
    yyyymmdd,
)

__all__ = [
    "blank_to_null", "normalize_brand", "parse_date", "parse_decimal",
    "parse_flag", "parse_integer", "ratio", "yyyymmdd",
]
