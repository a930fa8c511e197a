"""Column expressions shared by the operators; all run inside the JVM."""

from seasight.functions.dates import date_key, key_to_date, utc_date
from seasight.functions.money import MONEY, money, ratio, round_half_up, share, sum_money, sum_shares
from seasight.functions.text import (
    ROOM_KEYWORDS,
    classify_room,
    digits,
    is_money_column,
    norm_name,
    parse_flag,
    parse_rating,
    strip_query,
    trim_ws,
)

__all__ = [
    "MONEY",
    "ROOM_KEYWORDS",
    "classify_room",
    "date_key",
    "digits",
    "is_money_column",
    "key_to_date",
    "money",
    "norm_name",
    "parse_flag",
    "parse_rating",
    "ratio",
    "round_half_up",
    "share",
    "strip_query",
    "sum_money",
    "sum_shares",
    "trim_ws",
    "utc_date",
]
