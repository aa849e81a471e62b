"""Declared schemas and Parquet readers for the feeds and reference tables.

Raw feeds keep every value as received: times are text and labels are free
text. ``feed_offset`` is the arrival position within a feed (higher arrived
later; rows sharing an offset are replays of one message) and ``ingested_at``
the landing time. Reading with a declared schema, rather than trusting
whatever the files carry, pins the types every operator relies on and lets
Parquet prune columns the query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDERS_RAW = "factory_orders_raw"
DELIVERIES_RAW = "factory_deliveries_raw"
PLANTS = "factory_plants"
SUPPLIERS = "factory_suppliers"
MATERIALS = "factory_materials"

ORDERS_RAW_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("plant_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("material_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("expected_delivery_date", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

DELIVERIES_RAW_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("delivery_date", T.StringType()),
        T.StructField("delivered_quantity", T.LongType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

PLANTS_SCHEMA = T.StructType(
    [
        T.StructField("plant_id", T.StringType()),
        T.StructField("plant_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

SUPPLIERS_SCHEMA = T.StructType(
    [
        T.StructField("supplier_id", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("onboarded_at", T.TimestampNTZType()),
    ]
)

MATERIALS_SCHEMA = T.StructType(
    [
        T.StructField("material_id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("lead_time_days", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    ORDERS_RAW: ORDERS_RAW_SCHEMA,
    DELIVERIES_RAW: DELIVERIES_RAW_SCHEMA,
    PLANTS: PLANTS_SCHEMA,
    SUPPLIERS: SUPPLIERS_SCHEMA,
    MATERIALS: MATERIALS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_orders_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDERS_RAW)


def read_deliveries_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DELIVERIES_RAW)


def read_plants(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PLANTS)


def read_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SUPPLIERS)


def read_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MATERIALS)
