"""Column expressions shared by the operators."""

from forgemetrics.functions.exprs import (
    api_time_is_bad,
    held_out,
    hundredths,
    int_div,
    parse_api_time,
    round_div_half_away,
    seconds_between,
)

__all__ = [
    "api_time_is_bad",
    "held_out",
    "hundredths",
    "int_div",
    "parse_api_time",
    "round_div_half_away",
    "seconds_between",
]
