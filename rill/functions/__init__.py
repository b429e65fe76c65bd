"""Column expressions shared by the decoders and jobs."""

from rill.functions.dates import (
    completed_years,
    epoch_second,
    iso_date,
    month_day_year,
    second_start,
    utc_date,
    utc_instant,
)
from rill.functions.text import (
    char_length,
    decimal_number,
    field,
    is_blank,
    lenient_int,
    split_all,
    split_keep_inner,
    strict_int,
    upper_full,
    utf8_text,
)

__all__ = [
    "char_length",
    "completed_years",
    "decimal_number",
    "epoch_second",
    "field",
    "is_blank",
    "iso_date",
    "lenient_int",
    "month_day_year",
    "second_start",
    "split_all",
    "split_keep_inner",
    "strict_int",
    "upper_full",
    "utc_date",
    "utc_instant",
    "utf8_text",
]
