"""Column expressions shared by every job: money arithmetic, calendar rules and text matching."""

from ledgerlake.functions.money import MONEY, TOTAL, money_div, to_money, to_total
from ledgerlake.functions.dates import (
    month_boundaries,
    month_name,
    months_before,
    parse_ts,
    period_bounds,
    ts_lit,
    within,
)
from ledgerlake.functions.text import cut, is_blank, match_key, row_fingerprint, utf16_slice

__all__ = [
    "MONEY",
    "TOTAL",
    "money_div",
    "to_money",
    "to_total",
    "month_boundaries",
    "month_name",
    "months_before",
    "parse_ts",
    "period_bounds",
    "ts_lit",
    "within",
    "cut",
    "is_blank",
    "match_key",
    "row_fingerprint",
    "utf16_slice",
]
