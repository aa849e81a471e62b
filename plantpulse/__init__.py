"""plantpulse: Spark-native reporting on factory order and delivery feeds.

The library turns two raw, dirty operational feeds (order messages and
delivery messages) into trustworthy reports: typed source tables, deduplicated
clean tables, an order/delivery analysis table, daily service-level KPIs,
data-quality checks, volume-drop alerts and repeatable defect injection.

Everything is written as lazy DataFrame transformations over built-in Spark
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and plan the shuffles.

Sub-packages:

* ``functions`` -- column expressions (parsing, label standardization, rounding).
* ``sources``   -- declared schemas, Parquet and CSV readers and writers.
* ``operators`` -- reusable DataFrame operators (dedupe, joins, KPIs, checks,
  alerts, seeded sampling and defect injection, keyed merges).
* ``plans``     -- the order/delivery reports and jobs built from the operators.
* ``streaming`` -- Structured Streaming versions of the continuously kept tables.
"""

__version__ = "0.1.0"
