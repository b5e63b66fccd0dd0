"""Column expressions shared by the operators: parsing, calendar, rounding, ratings."""

from gridlens.functions.calendar import add_calendar, hour_key, season, weekday
from gridlens.functions.parsing import (
    DAY_FIRST_LAYOUTS,
    MONTH_FIRST_LAYOUTS,
    is_plain_numeric,
    parse_number,
    parse_timestamp,
)
from gridlens.functions.rounding import cents, round_ratio, to_scaled

__all__ = [
    "DAY_FIRST_LAYOUTS", "MONTH_FIRST_LAYOUTS",
    "add_calendar", "cents", "hour_key", "is_plain_numeric", "parse_number",
    "parse_timestamp", "round_ratio", "season", "to_scaled", "weekday",
]
