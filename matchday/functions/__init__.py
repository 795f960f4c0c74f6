"""Shared column expressions: surrogate keys, text parsing, exact rates."""

from matchday.functions.columns import (
    DATE_TEXT,
    INT_TEXT,
    NUMBER_TEXT,
    exact_mean,
    exact_pct,
    key_text,
    parse_decimal,
    parse_int,
    pct,
    surrogate_key,
    unicode_trim,
)
from matchday.functions.frames import spread

__all__ = [
    "DATE_TEXT",
    "INT_TEXT",
    "NUMBER_TEXT",
    "exact_mean",
    "exact_pct",
    "key_text",
    "parse_decimal",
    "parse_int",
    "pct",
    "spread",
    "surrogate_key",
    "unicode_trim",
]
