"""Strict timestamp parsing and day arithmetic.

Feed times are text. A value is accepted only in the exact layout
``yyyy-MM-dd HH:mm:ss`` (timestamps) or ``yyyy-MM-dd`` (days) with two-digit
fields and a real calendar date; any other text (``T`` separator, slashes,
day-first layouts, padding, empty text, words, 2024-02-30, month 13) gives
null. The layout is checked with a regular expression and the value is then
converted with ``try_cast`` to a zone-less timestamp, which rejects impossible
dates; the session time zone never enters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; ``\z`` anchors at the true end of the text, so a
# trailing newline does not slip through as it would with ``$``.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_exact(c: Column | str) -> Column:
    """Text in exactly ``yyyy-MM-dd HH:mm:ss`` -> timestamp_ntz, else null."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_date_exact(c: Column | str) -> Column:
    """Text in exactly ``yyyy-MM-dd`` -> midnight of that day as timestamp_ntz, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("timestamp_ntz"))


def elapsed_days_floor(start: Column | str, end: Column | str) -> Column:
    """Floor of (end - start) in days, fractions included: -1 h -> -1, +23 h -> 0.

    ``timestamp_diff`` in microseconds keeps the sign of partial days, unlike a
    day-unit difference, which truncates toward zero.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("bigint")


def delay_days(actual: Column | str, expected: Column | str) -> Column:
    """Signed whole days from the expected to the actual time, floored."""
    return elapsed_days_floor(expected, actual)


def day_of(c: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return _col(c).cast("date")
