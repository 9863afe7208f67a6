"""Column expressions shared by the jobs. All are built-in Spark SQL expressions."""

from trestle.functions.text import (
    ascii_digits,
    comma_fields,
    decimal_or_null,
    has_text,
    strip_ws,
    two_decimals,
)

__all__ = [
    "ascii_digits",
    "comma_fields",
    "decimal_or_null",
    "has_text",
    "strip_ws",
    "two_decimals",
]
