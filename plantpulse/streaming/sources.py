"""Streaming readers for the feed landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.sources.feeds import DELIVERIES_RAW_SCHEMA, ORDERS_RAW_SCHEMA

ORDERS = "orders"
DELIVERIES = "deliveries"


def feed_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` (a folder or glob), oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def order_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return feed_stream(spark, path, ORDERS_RAW_SCHEMA, files_per_trigger)


def delivery_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return feed_stream(spark, path, DELIVERIES_RAW_SCHEMA, files_per_trigger)


def tagged_union(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One stream carrying both feeds: ``feed`` names the source, ``o``/``d`` hold the row."""
    o = orders.select(
        F.lit(ORDERS).alias("feed"),
        F.struct(*orders.columns).alias("o"),
        F.lit(None).cast(deliveries.select(F.struct(*deliveries.columns)).schema[0].dataType).alias("d"),
    )
    d = deliveries.select(
        F.lit(DELIVERIES).alias("feed"),
        F.lit(None).cast(orders.select(F.struct(*orders.columns)).schema[0].dataType).alias("o"),
        F.struct(*deliveries.columns).alias("d"),
    )
    return o.unionByName(d)


def split_tagged(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The order rows and the delivery rows of a micro-batch of ``tagged_union``."""
    return (
        batch.where(F.col("feed") == ORDERS).select("o.*"),
        batch.where(F.col("feed") == DELIVERIES).select("d.*"),
    )
