"""Column-level expressions used by the operators and plans."""

from plantpulse.functions.numeric import round_half_even
from plantpulse.functions.stamps import run_stamp, run_time_text
from plantpulse.functions.text import (
    DELIVERY_STATUS_MAP,
    ORDER_STATUS_MAP,
    UNKNOWN,
    WHITESPACE,
    map_with_default,
    normalize_text,
    standardize,
    standardize_delivery_status,
    standardize_order_status,
)
from plantpulse.functions.time import (
    DATE_PATTERN,
    TIMESTAMP_PATTERN,
    day_of,
    delay_days,
    elapsed_days_floor,
    parse_date_exact,
    parse_timestamp_exact,
)

__all__ = [
    "DATE_PATTERN",
    "DELIVERY_STATUS_MAP",
    "ORDER_STATUS_MAP",
    "TIMESTAMP_PATTERN",
    "UNKNOWN",
    "WHITESPACE",
    "day_of",
    "delay_days",
    "elapsed_days_floor",
    "map_with_default",
    "normalize_text",
    "parse_date_exact",
    "parse_timestamp_exact",
    "round_half_even",
    "run_stamp",
    "run_time_text",
    "standardize",
    "standardize_delivery_status",
    "standardize_order_status",
]
