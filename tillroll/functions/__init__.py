"""Column expressions shared by the probes, the cleaning rules and the reports."""

from tillroll.functions.dates import parse_invoice_date, parse_invoice_date_strict
from tillroll.functions.growth import growth_text
from tillroll.functions.text import is_blank, is_padded, space_trim, title_case

__all__ = [
    "growth_text",
    "is_blank",
    "is_padded",
    "parse_invoice_date",
    "parse_invoice_date_strict",
    "space_trim",
    "title_case",
]
