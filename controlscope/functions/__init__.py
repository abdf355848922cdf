"""Column expressions shared by the audit jobs: text cleansing, lenient date
and amount parsing, rating bands and display formats. All are built from
native Spark functions so they stay inside whole-stage code generation."""

from controlscope.functions.text import strip_ws, norm
from controlscope.functions.dates import add_dates, add_timestamps, iso_date_text
from controlscope.functions.amounts import parse_amount, parse_number
from controlscope.functions.bands import band_label, risk_rating, aging_bucket

__all__ = [
    "strip_ws",
    "norm",
    "add_dates",
    "add_timestamps",
    "iso_date_text",
    "parse_amount",
    "parse_number",
    "band_label",
    "risk_rating",
    "aging_bucket",
]
