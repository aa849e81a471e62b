"""Column functions against plain-Python statements of the same rules, on random inputs."""

from __future__ import annotations

import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantpulse.functions import (
    DELIVERY_STATUS_MAP,
    ORDER_STATUS_MAP,
    parse_timestamp_exact,
    standardize_delivery_status,
    standardize_order_status,
)

_SPACES = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", " ", "　", "​"]
_WORDS = list(ORDER_STATUS_MAP) + list(DELIVERY_STATUS_MAP) + ["In", "PROGRESS", "On", "TIME", "x", "_", "ＯＰＥＮ"]

labels = st.one_of(
    st.none(),
    st.lists(st.sampled_from(_SPACES + _WORDS + [w.upper() for w in _WORDS]), max_size=5).map("".join),
    st.text(max_size=8),
)


def _python_standard(label, vocabulary):
    if label is None:
        return "UNKNOWN"
    return vocabulary.get(label.strip().lower(), "UNKNOWN")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(labels, min_size=1, max_size=60))
def test_standardize_matches_python_rule(spark, batch):
    df = spark.createDataFrame([(v,) for v in batch], "v string")
    got = df.select(
        standardize_order_status("v").alias("o"), standardize_delivery_status("v").alias("d")
    ).collect()
    for v, r in zip(batch, got):
        assert r.o == _python_standard(v, ORDER_STATUS_MAP), repr(v)
        assert r.d == _python_standard(v, DELIVERY_STATUS_MAP), repr(v)


_LAYOUT = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def _python_parse(text):
    if text is None or not _LAYOUT.fullmatch(text) or not text.isascii():
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
stamps = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}",
        st.integers(1, 9999), st.integers(0, 14), st.integers(0, 33), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61), st.sampled_from([" ", "T", "  ", "/"]),
    ),
    st.lists(st.one_of(digits, st.sampled_from(["-", ":", " ", "/", ".", "T"])), max_size=12).map("".join),
    st.none(),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(stamps, min_size=1, max_size=60))
def test_parse_matches_strict_python_rule(spark, batch):
    df = spark.createDataFrame([(v,) for v in batch], "v string")
    got = df.select(parse_timestamp_exact(F.col("v")).alias("p")).collect()
    for v, r in zip(batch, got):
        assert r.p == _python_parse(v), repr(v)
