"""Column expressions built from Spark's built-in functions."""

from rxmart.functions.exprs import (
    LEVEL_NUMBERS, all_false, any_true, clean, contains_pattern, date_int, date_text, decimal_text,
    fold, level_number, null_safe_keys, one_decimal_text, parse_long, percent_change, round_half_even,
    sum_or_null,
)

__all__ = [
    "LEVEL_NUMBERS", "all_false", "any_true", "clean", "contains_pattern", "date_int", "date_text",
    "decimal_text", "fold", "level_number", "null_safe_keys", "one_decimal_text", "parse_long",
    "percent_change", "round_half_even", "sum_or_null",
]
