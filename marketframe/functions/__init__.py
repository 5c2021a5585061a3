"""Column expressions: parsing of landed text, period labels and classifiers.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation on the executors.
"""

from marketframe.functions.coerce import parse_date, parse_iso_date, parse_number
from marketframe.functions.labels import ascii_lower, contains_phrase, regime_label
from marketframe.functions.periods import age_days, iso_label, month_label, year_label

__all__ = [
    "parse_date",
    "parse_iso_date",
    "parse_number",
    "ascii_lower",
    "contains_phrase",
    "regime_label",
    "age_days",
    "iso_label",
    "month_label",
    "year_label",
]
