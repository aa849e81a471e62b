"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.tables import settle


def _nearest(pairs: DataFrame) -> DataFrame:
    """For every ``a`` the smaller of itself and its smallest neighbour."""
    return pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` that is not the smallest of its component.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest node around, until each component is one star. Rounds grow
    with the logarithm of a component's size, and no component is gathered in
    one place.
    """
    links = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = links.union(links.select("b", "a"))
        larger = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = settle(larger, "links")
        low = _nearest(larger)
        smaller = larger.join(low, "a").select("b", "low").union(low.select("a", "low"))
        links = settle(smaller.where("b <> low").toDF("a", "b").distinct(), "links")
