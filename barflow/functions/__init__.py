"""Column expressions shared by the jobs; all run inside the JVM."""

from barflow.functions.bars import (
    all_of,
    any_of,
    epoch_hours,
    epoch_micros,
    finite,
    is_whole_hour,
    normalize_symbol,
    parse_datetime_text,
    parse_measure_text,
    positive_finite,
)

__all__ = [
    "all_of",
    "any_of",
    "epoch_hours",
    "epoch_micros",
    "finite",
    "is_whole_hour",
    "normalize_symbol",
    "parse_datetime_text",
    "parse_measure_text",
    "positive_finite",
]
