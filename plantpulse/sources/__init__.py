"""Schemas, readers and writers for the feeds, reference tables and reports."""

from plantpulse.sources.feeds import (
    DELIVERIES_RAW,
    DELIVERIES_RAW_SCHEMA,
    MATERIALS,
    MATERIALS_SCHEMA,
    ORDERS_RAW,
    ORDERS_RAW_SCHEMA,
    PLANTS,
    PLANTS_SCHEMA,
    SUPPLIERS,
    SUPPLIERS_SCHEMA,
    read_deliveries_raw,
    read_materials,
    read_orders_raw,
    read_plants,
    read_suppliers,
    read_table,
    table_path,
)

__all__ = [
    "DELIVERIES_RAW",
    "DELIVERIES_RAW_SCHEMA",
    "MATERIALS",
    "MATERIALS_SCHEMA",
    "ORDERS_RAW",
    "ORDERS_RAW_SCHEMA",
    "PLANTS",
    "PLANTS_SCHEMA",
    "SUPPLIERS",
    "SUPPLIERS_SCHEMA",
    "read_deliveries_raw",
    "read_materials",
    "read_orders_raw",
    "read_plants",
    "read_suppliers",
    "read_table",
    "table_path",
]
