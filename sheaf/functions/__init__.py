"""Column expressions used by the sources, operators and plans."""

from sheaf.functions.stats import ols_two_regressors, pair_count, pearson, slope_and_level
from sheaf.functions.text import csv_field_count, drop_trailing_cr, invalid_utf8_bytes, utf8_text
from sheaf.functions.time import iso_to_utc, on_or_after, pattern_to_utc

__all__ = [
    "csv_field_count",
    "drop_trailing_cr",
    "invalid_utf8_bytes",
    "iso_to_utc",
    "ols_two_regressors",
    "on_or_after",
    "pair_count",
    "pattern_to_utc",
    "pearson",
    "slope_and_level",
    "utf8_text",
]
