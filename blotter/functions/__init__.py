"""Column-level functions: every one returns a Spark Column built from
built-in expressions, so it stays inside whole-stage codegen."""

from blotter.functions.calendar import (
    date_part, event_date, month_bin, hour_bin, parse_year, year_bucket,
    update_sort_key, update_date,
)
from blotter.functions.predicates import is_header, not_header, domestic_known_arrest, arrest_label
from blotter.functions.text import (
    csv_split, csv_unquote, csv_field, csv_quote, csv_record, quote_count_is_odd,
    masked_label, parse_long, text_key,
)

__all__ = [
    "date_part", "event_date", "month_bin", "hour_bin", "parse_year", "year_bucket",
    "update_sort_key", "update_date",
    "is_header", "not_header", "domestic_known_arrest", "arrest_label",
    "csv_split", "csv_unquote", "csv_field", "csv_quote", "csv_record", "quote_count_is_odd",
    "masked_label", "parse_long", "text_key",
]
