"""Text normalization and label standardization.

Status labels arrive in many spellings. They are standardized by stripping
white space at both ends, lower-casing, and looking the result up in a small
vocabulary; anything not in the vocabulary (including empty text and null)
becomes ``UNKNOWN``. Inner white space is kept as it is, so ``"in  progress"``
with two spaces does not match. The mapping is deliberately not idempotent:
an already standard value such as ``IN_PROGRESS`` lower-cases to
``in_progress``, which is not in the vocabulary.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's ``str.isspace()`` is true, in code point
# order: the ASCII controls TAB..CR and FS..US, space, NEL, no-break space,
# Ogham space mark, the U+2000..U+200A spaces, line and paragraph separators,
# narrow no-break space, medium mathematical space and the ideographic space.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN = "UNKNOWN"

# Order status vocabulary: normalized label -> standard value.
ORDER_STATUS_MAP: dict[str, str] = {
    "created": "CREATED",
    "open": "OPEN",
    "confirmed": "CONFIRMED",
    "in progress": "IN_PROGRESS",
}

# Delivery status vocabulary: normalized label -> standard value.
DELIVERY_STATUS_MAP: dict[str, str] = {
    "delivered": "DELIVERED",
    "complete": "DELIVERED",
    "completed": "DELIVERED",
    "late": "LATE",
    "on time": "ON_TIME",
    "ontime": "ON_TIME",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Cast to text, strip Unicode white space at both ends and lower-case."""
    return F.lower(F.btrim(_col(c).cast("string"), F.lit(WHITESPACE)))


def map_with_default(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Look ``c`` up in a literal dictionary; missing keys and null give ``default``."""
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), F.lit(default))


def standardize(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Normalize a free-text label and map it onto a vocabulary."""
    return map_with_default(normalize_text(c), mapping, default)


def standardize_order_status(c: Column | str) -> Column:
    """Order status -> CREATED / OPEN / CONFIRMED / IN_PROGRESS / UNKNOWN."""
    return standardize(c, ORDER_STATUS_MAP)


def standardize_delivery_status(c: Column | str) -> Column:
    """Delivery status -> DELIVERED / LATE / ON_TIME / UNKNOWN."""
    return standardize(c, DELIVERY_STATUS_MAP)
