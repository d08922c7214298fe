"""Column expressions shared by the operators (all JVM-side built-ins)."""

from strata.functions.dates import DATE_FORMATS, date_format_category, parse_date
from strata.functions.keys import full_match
from strata.functions.money import exact_sum, money, round_ratio, to_cents_decimal
from strata.functions.text import base_name, normalize_label, truncate_text

__all__ = [
    "DATE_FORMATS",
    "base_name",
    "date_format_category",
    "exact_sum",
    "full_match",
    "money",
    "normalize_label",
    "parse_date",
    "round_ratio",
    "to_cents_decimal",
    "truncate_text",
]
