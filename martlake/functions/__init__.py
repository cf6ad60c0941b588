"""Column expressions shared by the jobs: time parsing, day arithmetic, seeded draws, names."""

from martlake.functions.dates import (
    calendar_days,
    elapsed_days,
    elapsed_hours,
    sunday_week_of_year,
    yyyymmdd_key,
)
from martlake.functions.draws import pick_by_cumulative_share, uniform_draw
from martlake.functions.text import fold_accents, standardize_name
from martlake.functions.timeparse import TIME_TEXT_PATTERN, parse_time

__all__ = [
    "TIME_TEXT_PATTERN",
    "calendar_days",
    "elapsed_days",
    "elapsed_hours",
    "fold_accents",
    "parse_time",
    "pick_by_cumulative_share",
    "standardize_name",
    "sunday_week_of_year",
    "uniform_draw",
    "yyyymmdd_key",
]
