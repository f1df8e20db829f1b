"""Column expressions shared by the cleaning operators."""

from tillwise.functions.dates import DATE_FORMATS, date_format_class, parse_sale_date
from tillwise.functions.numbers import parse_decimal_text, parse_int_text, parse_money_text
from tillwise.functions.text import (
    MISSING_MARKERS,
    is_marker_or_null,
    null_if_marker,
    strip_unicode,
    title_case,
)

__all__ = [
    "DATE_FORMATS",
    "MISSING_MARKERS",
    "date_format_class",
    "is_marker_or_null",
    "null_if_marker",
    "parse_decimal_text",
    "parse_int_text",
    "parse_money_text",
    "parse_sale_date",
    "strip_unicode",
    "title_case",
]
