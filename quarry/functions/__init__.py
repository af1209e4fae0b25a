"""Column expressions shared by the operators. All are Spark built-ins, so they
stay inside whole-stage code generation."""

from quarry.functions.dates import day_from_text, iso_day, iso_year, trim_space
from quarry.functions.numeric import exact_product, is_finite, is_nan_safe, large_product
from quarry.functions.text import (
    bracket_balanced,
    count_ascii_digits,
    has_unicode_digit,
    non_space_length,
    space_tokens,
    token_count,
)

__all__ = [
    "bracket_balanced",
    "count_ascii_digits",
    "day_from_text",
    "exact_product",
    "has_unicode_digit",
    "is_finite",
    "is_nan_safe",
    "iso_day",
    "iso_year",
    "large_product",
    "non_space_length",
    "space_tokens",
    "token_count",
    "trim_space",
]
