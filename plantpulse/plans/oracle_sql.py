"""Reference SQL (DuckDB dialect) stating what the core layers compute.

These statements run over the raw tables registered as views under their
own names and are used by the test suite as independent statements of the
expected results. They are written row-at-a-time and in one engine's SQL on
purpose: a second, plain formulation to compare the Spark plans against.
"""

from __future__ import annotations

from plantpulse.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")

TS_RX = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
DATE_RX = r"\d{4}-\d{2}-\d{2}"


def _ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{TS_RX}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


def _day(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{DATE_RX}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS TIMESTAMP) END"
    )


def _norm(col: str) -> str:
    return f"lower(trim(CAST({col} AS VARCHAR), '{_WS}'))"


ORDER_STATUS_SQL = (
    f"coalesce(CASE {_norm('status')} WHEN 'created' THEN 'CREATED' WHEN 'open' THEN 'OPEN' "
    "WHEN 'confirmed' THEN 'CONFIRMED' WHEN 'in progress' THEN 'IN_PROGRESS' END, 'UNKNOWN')"
)
DELIVERY_STATUS_SQL = (
    f"coalesce(CASE {_norm('delivery_status')} WHEN 'delivered' THEN 'DELIVERED' "
    "WHEN 'complete' THEN 'DELIVERED' WHEN 'completed' THEN 'DELIVERED' WHEN 'late' THEN 'LATE' "
    "WHEN 'on time' THEN 'ON_TIME' WHEN 'ontime' THEN 'ON_TIME' END, 'UNKNOWN')"
)

SOURCE_ORDERS_SQL = f"""
SELECT order_id, plant_id, supplier_id, material_id,
       {_ts('order_date')} AS order_date,
       {_day('expected_delivery_date')} AS expected_delivery_date,
       quantity, status,
       {_ts('updated_at')} AS updated_at,
       feed_offset, ingested_at
FROM factory_orders_raw
"""

SOURCE_DELIVERIES_SQL = f"""
SELECT delivery_id, order_id,
       {_ts('delivery_date')} AS delivery_date,
       delivered_quantity, delivery_status,
       {_ts('updated_at')} AS updated_at,
       feed_offset, ingested_at
FROM factory_deliveries_raw
"""

CLEAN_ORDERS_SQL = f"""
WITH s AS ({SOURCE_ORDERS_SQL}),
last AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY feed_offset DESC) AS rn FROM s
)
SELECT order_id, plant_id, supplier_id, material_id, order_date, expected_delivery_date,
       quantity, {ORDER_STATUS_SQL} AS status, updated_at
FROM last
WHERE rn = 1 AND quantity > 0 AND order_id IS NOT NULL AND order_date IS NOT NULL
  AND expected_delivery_date IS NOT NULL
"""

CLEAN_DELIVERIES_SQL = f"""
WITH s AS ({SOURCE_DELIVERIES_SQL}),
last AS (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY feed_offset DESC) AS rn FROM s
)
SELECT delivery_id, order_id, delivery_date, delivered_quantity,
       {DELIVERY_STATUS_SQL} AS delivery_status, updated_at
FROM last
WHERE rn = 1 AND delivered_quantity > 0 AND delivery_id IS NOT NULL AND order_id IS NOT NULL
  AND delivery_date IS NOT NULL
"""

PREPARED_ORDERS_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}), d AS ({CLEAN_DELIVERIES_SQL}),
j AS (
  SELECT o.order_id, o.plant_id, o.supplier_id, o.material_id, o.order_date,
         o.expected_delivery_date, o.quantity, o.status, o.updated_at AS updated_at_order,
         d.delivery_id, d.delivery_date, d.delivered_quantity, d.delivery_status,
         d.updated_at AS updated_at_delivery,
         CAST(floor(date_diff('microsecond', o.expected_delivery_date, d.delivery_date)
                    / 86400000000.0) AS BIGINT) AS delivery_delay_days
  FROM o LEFT JOIN d ON o.order_id = d.order_id
)
SELECT *, CAST(CASE WHEN delivery_delay_days <= 0 THEN 1 ELSE 0 END AS INTEGER) AS on_time_flag,
       CAST(CASE WHEN delivery_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_delivery,
       CAST(order_date AS DATE) AS order_day
FROM j
"""


def kpi_sql(group_cols: str, source: str = f"({PREPARED_ORDERS_SQL})") -> str:
    """KPI aggregation over the prepared rows, grouped by ``group_cols``."""
    return f"""
SELECT {group_cols},
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT delivery_id) AS total_deliveries,
       round_even(avg(on_time_flag) * 10000.0, 0) / 10000.0 + 0.0 AS on_time_delivery_rate,
       round_even(avg(delivery_delay_days) * 100.0, 0) / 100.0 + 0.0 AS avg_delivery_delay_days
FROM {source} p
GROUP BY {group_cols}
"""


DAILY_KPI_SQL = f"""
SELECT order_day AS date, total_orders, total_deliveries, on_time_delivery_rate,
       avg_delivery_delay_days
FROM ({kpi_sql('order_day')}) k
WHERE order_day IS NOT NULL
ORDER BY date
"""


def _check(name: str, table: str, count_sql: str, stamped: bool = False) -> str:
    return f"""
SELECT '{name}' AS check_name, '{table}' AS table_name, CAST(fc AS BIGINT) AS failed_count,
       CASE WHEN fc = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM ({count_sql}) c
"""


DUPLICATE_ORDER_COUNT_SQL = (
    "SELECT count(*) - count(DISTINCT order_id) "
    "- CASE WHEN count(*) > count(order_id) THEN 1 ELSE 0 END AS fc FROM factory_orders_raw"
)
MISSING_SUPPLIER_COUNT_SQL = "SELECT count(*) FILTER (WHERE supplier_id IS NULL) AS fc FROM factory_orders_raw"
INVALID_QUANTITY_COUNT_SQL = "SELECT count(*) FILTER (WHERE quantity <= 0) AS fc FROM factory_orders_raw"

ORPHAN_DELIVERY_ROWS_SQL = """
SELECT d.* FROM factory_deliveries_raw d
WHERE NOT EXISTS (SELECT 1 FROM factory_orders_raw o WHERE o.order_id IS NOT DISTINCT FROM d.order_id)
"""
ORPHAN_COUNT_SQL = f"SELECT count(*) AS fc FROM ({ORPHAN_DELIVERY_ROWS_SQL}) x"

CHECK_DUPLICATE_ORDER_IDS_SQL = _check("duplicate_order_id_check", "factory_orders_raw", DUPLICATE_ORDER_COUNT_SQL)
CHECK_MISSING_SUPPLIER_SQL = _check("missing_supplier_id_check", "factory_orders_raw", MISSING_SUPPLIER_COUNT_SQL)
CHECK_INVALID_ORDER_QUANTITY_SQL = _check(
    "invalid_order_quantity_check", "factory_orders_raw", INVALID_QUANTITY_COUNT_SQL
)
CHECK_ORPHAN_DELIVERIES_SQL = _check("orphan_delivery_check", "factory_deliveries_raw", ORPHAN_COUNT_SQL)

# The four-check report without its run-time column.
DQ_REPORT_UNSTAMPED_SQL = f"""
SELECT check_name, table_name, failed_count, status FROM (
  SELECT 1 AS k, * FROM ({CHECK_DUPLICATE_ORDER_IDS_SQL})
  UNION ALL SELECT 2, * FROM ({CHECK_MISSING_SUPPLIER_SQL})
  UNION ALL SELECT 3, * FROM ({CHECK_INVALID_ORDER_QUANTITY_SQL})
  UNION ALL SELECT 4, * FROM ({CHECK_ORPHAN_DELIVERIES_SQL})
) ORDER BY k
"""

DELIVERY_DQ_CHECKS_UNSTAMPED_SQL = f"""
SELECT check_name, table_name, failed_count, status FROM (
  SELECT 1 AS k, * FROM ({_check('duplicate_delivery_id_check', 'factory_deliveries_raw',
      "SELECT count(*) - count(DISTINCT delivery_id) - CASE WHEN count(*) > count(delivery_id) "
      "THEN 1 ELSE 0 END AS fc FROM factory_deliveries_raw")})
  UNION ALL SELECT 2, * FROM ({_check('missing_order_id_check', 'factory_deliveries_raw',
      "SELECT count(*) FILTER (WHERE order_id IS NULL) AS fc FROM factory_deliveries_raw")})
  UNION ALL SELECT 3, * FROM ({_check('invalid_delivered_quantity_check', 'factory_deliveries_raw',
      "SELECT count(*) FILTER (WHERE delivered_quantity <= 0) AS fc FROM factory_deliveries_raw")})
) ORDER BY k
"""


def _unknown_ref(col: str, table: str, key: str) -> str:
    return (
        f"SELECT count(*) AS fc FROM factory_orders_raw o WHERE o.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {table} r WHERE r.{key} = o.{col})"
    )


DIMENSION_REFERENCE_CHECK_UNSTAMPED_SQL = f"""
SELECT check_name, table_name, failed_count, status FROM (
  SELECT 1 AS k, * FROM ({_check('unknown_plant_id_check', 'factory_orders_raw',
      _unknown_ref('plant_id', 'factory_plants', 'plant_id'))})
  UNION ALL SELECT 2, * FROM ({_check('unknown_supplier_id_check', 'factory_orders_raw',
      _unknown_ref('supplier_id', 'factory_suppliers', 'supplier_id'))})
  UNION ALL SELECT 3, * FROM ({_check('unknown_material_id_check', 'factory_orders_raw',
      _unknown_ref('material_id', 'factory_materials', 'material_id'))})
) ORDER BY k
"""

ORDER_VOLUME_CHANGE_SQL = f"""
WITH k AS ({DAILY_KPI_SQL}),
c AS (
  SELECT date, total_orders AS current_value,
         CAST(lag(total_orders) OVER (ORDER BY date) AS DOUBLE) AS previous_value
  FROM k
)
SELECT date, current_value, previous_value,
       CASE WHEN previous_value <> 0
            THEN (CAST(current_value AS DOUBLE) - previous_value) / previous_value END AS pct_change
FROM c ORDER BY date
"""

ALERT_MESSAGE = "Daily total_orders dropped by more than 40% compared with the previous day."

VOLUME_DROP_ALERTS_UNSTAMPED_SQL = f"""
SELECT 'ORDER_VOLUME_DROP' AS alert_type, date, current_value, previous_value,
       round_even(pct_change * 10000.0, 0) / 10000.0 + 0.0 AS pct_change,
       '{ALERT_MESSAGE}' AS message
FROM ({ORDER_VOLUME_CHANGE_SQL}) c
WHERE pct_change < -0.4
ORDER BY date
"""

CALENDAR_DAY_VOLUME_ALERTS_UNSTAMPED_SQL = f"""
WITH k AS ({DAILY_KPI_SQL}),
days AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM k
),
filled AS (
  SELECT d.date, coalesce(k.total_orders, 0) AS v FROM days d LEFT JOIN k ON k.date = d.date
),
c AS (
  SELECT date, v AS current_value, CAST(lag(v) OVER (ORDER BY date) AS DOUBLE) AS previous_value
  FROM filled
),
p AS (
  SELECT *, CASE WHEN previous_value <> 0
                 THEN (CAST(current_value AS DOUBLE) - previous_value) / previous_value END AS pct
  FROM c
)
SELECT 'ORDER_VOLUME_DROP' AS alert_type, date, CAST(current_value AS BIGINT) AS current_value,
       previous_value, round_even(pct * 10000.0, 0) / 10000.0 + 0.0 AS pct_change,
       '{ALERT_MESSAGE}' AS message
FROM p WHERE pct < -0.4 ORDER BY date
"""

DAILY_KPI_BY_PLANT_SQL = f"""
SELECT k.plant_id, p.plant_name, k.order_day AS date, k.total_orders, k.total_deliveries,
       k.on_time_delivery_rate, k.avg_delivery_delay_days
FROM (SELECT * FROM ({kpi_sql('plant_id, order_day')}) WHERE order_day IS NOT NULL) k
LEFT JOIN factory_plants p ON p.plant_id = k.plant_id
ORDER BY k.plant_id, date
"""

VOLUME_DROP_ALERTS_BY_PLANT_UNSTAMPED_SQL = f"""
WITH k AS ({DAILY_KPI_BY_PLANT_SQL}),
c AS (
  SELECT plant_id, date, total_orders AS current_value,
         CAST(lag(total_orders) OVER (PARTITION BY plant_id ORDER BY date) AS DOUBLE) AS previous_value
  FROM k
),
p AS (
  SELECT *, CASE WHEN previous_value <> 0
                 THEN (CAST(current_value AS DOUBLE) - previous_value) / previous_value END AS pct
  FROM c
)
SELECT plant_id, 'ORDER_VOLUME_DROP' AS alert_type, date, current_value, previous_value,
       round_even(pct * 10000.0, 0) / 10000.0 + 0.0 AS pct_change, '{ALERT_MESSAGE}' AS message
FROM p WHERE pct < -0.4 ORDER BY plant_id, date
"""

SUPPLIER_DELIVERY_PERFORMANCE_SQL = f"""
SELECT k.supplier_id, s.supplier_name, k.total_orders, k.total_deliveries,
       k.on_time_delivery_rate, k.avg_delivery_delay_days
FROM ({kpi_sql('supplier_id')}) k LEFT JOIN factory_suppliers s ON s.supplier_id = k.supplier_id
"""

MATERIAL_DELIVERY_PERFORMANCE_SQL = f"""
SELECT k.material_id, m.category, k.total_orders, k.total_deliveries,
       k.on_time_delivery_rate, k.avg_delivery_delay_days
FROM ({kpi_sql('material_id')}) k LEFT JOIN factory_materials m ON m.material_id = k.material_id
"""

DELIVERY_DELAY_HISTOGRAM_SQL = f"""
SELECT delivery_delay_days AS delay_days, count(*) AS deliveries
FROM ({PREPARED_ORDERS_SQL}) p WHERE has_delivery = 1
GROUP BY 1 ORDER BY 1
"""

UNDELIVERED_ORDERS_SQL = f"""
SELECT order_id, plant_id, supplier_id, order_day, expected_delivery_date, quantity, status
FROM ({PREPARED_ORDERS_SQL}) p WHERE has_delivery = 0
"""

ORDERS_WITH_REFERENCE_DATA_SQL = f"""
SELECT p.order_id, p.delivery_id, p.plant_id, pl.plant_name, pl.region, p.supplier_id,
       s.supplier_name, s.country_code, p.material_id, m.category
FROM ({PREPARED_ORDERS_SQL}) p
LEFT JOIN factory_plants pl ON pl.plant_id = p.plant_id
LEFT JOIN factory_suppliers s ON s.supplier_id = p.supplier_id
LEFT JOIN factory_materials m ON m.material_id = p.material_id
"""

_ORDER_RAW_COLS = (
    "order_id, plant_id, supplier_id, material_id, order_date, expected_delivery_date, quantity, "
    "status, updated_at, feed_offset, ingested_at"
)
_DELIVERY_RAW_COLS = (
    "delivery_id, order_id, delivery_date, delivered_quantity, delivery_status, updated_at, "
    "feed_offset, ingested_at"
)


def _dedupe(table: str, key: str, cols: str, direction: str) -> str:
    return f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY feed_offset {direction}) AS rn FROM {table}
) WHERE rn = 1
"""


DEDUPE_ORDERS_KEEP_LAST_SQL = _dedupe("factory_orders_raw", "order_id", _ORDER_RAW_COLS, "DESC")
DEDUPE_ORDERS_KEEP_FIRST_SQL = _dedupe("factory_orders_raw", "order_id", _ORDER_RAW_COLS, "ASC")
DEDUPE_DELIVERIES_KEEP_LAST_SQL = _dedupe("factory_deliveries_raw", "delivery_id", _DELIVERY_RAW_COLS, "DESC")

MARK_DUPLICATE_ORDERS_SQL = """
SELECT order_id, feed_offset,
       row_number() OVER (PARTITION BY order_id ORDER BY feed_offset) > 1 AS is_duplicate
FROM factory_orders_raw
"""

STANDARDIZE_ORDER_STATUS_SQL = f"""
SELECT status AS raw_status, {ORDER_STATUS_SQL} AS standard_status, count(*) AS row_count
FROM factory_orders_raw GROUP BY status
"""

STANDARDIZE_DELIVERY_STATUS_SQL = f"""
SELECT delivery_status AS raw_status, {DELIVERY_STATUS_SQL} AS standard_status, count(*) AS row_count
FROM factory_deliveries_raw GROUP BY delivery_status
"""

UNKNOWN_STATUS_VALUES_SQL = f"""
SELECT 'factory_orders_raw' AS table_name, raw_status, row_count AS rows
FROM ({STANDARDIZE_ORDER_STATUS_SQL}) WHERE standard_status = 'UNKNOWN'
UNION ALL
SELECT 'factory_deliveries_raw', raw_status, row_count
FROM ({STANDARDIZE_DELIVERY_STATUS_SQL}) WHERE standard_status = 'UNKNOWN'
"""


def _parse_row(table: str, col: str, parsed: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
        f"count(*) FILTER (WHERE {col} IS NULL) AS null_values, "
        f"count(*) FILTER (WHERE {col} IS NOT NULL AND ({parsed}) IS NULL) AS bad_values FROM {table}"
    )


TIMESTAMP_PARSE_FAILURES_SQL = " UNION ALL ".join(
    [
        _parse_row("factory_orders_raw", "order_date", _ts("order_date")),
        _parse_row("factory_orders_raw", "expected_delivery_date", _day("expected_delivery_date")),
        _parse_row("factory_orders_raw", "updated_at", _ts("updated_at")),
        _parse_row("factory_deliveries_raw", "delivery_date", _ts("delivery_date")),
        _parse_row("factory_deliveries_raw", "updated_at", _ts("updated_at")),
    ]
)

INGEST_LAG_HISTOGRAM_SQL = f"""
SELECT table_name, lag_days, count(*) AS rows FROM (
  SELECT 'factory_orders_raw' AS table_name,
         CAST(floor(date_diff('microsecond', {_ts('updated_at')}, ingested_at) / 86400000000.0) AS BIGINT)
           AS lag_days
  FROM factory_orders_raw
  UNION ALL
  SELECT 'factory_deliveries_raw',
         CAST(floor(date_diff('microsecond', {_ts('updated_at')}, ingested_at) / 86400000000.0) AS BIGINT)
  FROM factory_deliveries_raw
) GROUP BY table_name, lag_days
"""

DUPLICATE_ORDER_KEYS_SQL = """
WITH g AS (
  SELECT order_id, count(*) AS copies, count(DISTINCT feed_offset) AS distinct_offsets,
         min(feed_offset) AS first_offset, max(feed_offset) AS last_offset
  FROM factory_orders_raw GROUP BY order_id HAVING count(*) > 1
),
v AS (
  SELECT order_id, count(*) AS versions FROM (
    SELECT DISTINCT order_id, plant_id, supplier_id, material_id, order_date,
           expected_delivery_date, quantity, status, updated_at
    FROM factory_orders_raw
  ) GROUP BY order_id
)
SELECT g.order_id, g.copies, g.distinct_offsets, v.versions, g.first_offset, g.last_offset
FROM g JOIN v ON g.order_id IS NOT DISTINCT FROM v.order_id
"""

ORDER_REJECTS_SQL = f"""
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY feed_offset DESC) AS rn
    FROM factory_orders_raw WHERE order_id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_offset) AS rn
    FROM factory_orders_raw WHERE order_id IS NULL
  ) WHERE rn = 1
),
r AS (
  SELECT {_ORDER_RAW_COLS},
    CASE WHEN order_id IS NULL THEN 'missing_order_id'
         WHEN quantity IS NULL THEN 'missing_quantity'
         WHEN quantity <= 0 THEN 'non_positive_quantity'
         WHEN ({_ts('order_date')}) IS NULL THEN 'bad_order_date'
         WHEN ({_day('expected_delivery_date')}) IS NULL THEN 'bad_expected_delivery_date'
    END AS reject_reason
  FROM c
)
SELECT * FROM r WHERE reject_reason IS NOT NULL
"""

DELIVERY_REJECTS_SQL = f"""
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY feed_offset DESC) AS rn
    FROM factory_deliveries_raw WHERE delivery_id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_offset) AS rn
    FROM factory_deliveries_raw WHERE delivery_id IS NULL
  ) WHERE rn = 1
),
r AS (
  SELECT {_DELIVERY_RAW_COLS},
    CASE WHEN delivery_id IS NULL THEN 'missing_delivery_id'
         WHEN order_id IS NULL THEN 'missing_order_id'
         WHEN delivered_quantity IS NULL THEN 'missing_delivered_quantity'
         WHEN delivered_quantity <= 0 THEN 'non_positive_quantity'
         WHEN ({_ts('delivery_date')}) IS NULL THEN 'bad_delivery_date'
    END AS reject_reason
  FROM c
)
SELECT * FROM r WHERE reject_reason IS NOT NULL
"""

ORDERS_CURRENT_STATE_SQL = f"""
SELECT {_ORDER_RAW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY feed_offset DESC) AS rn
  FROM factory_orders_raw WHERE order_id IS NOT NULL
) WHERE rn = 1
"""

DELIVERIES_CURRENT_STATE_SQL = f"""
SELECT {_DELIVERY_RAW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY feed_offset DESC) AS rn
  FROM factory_deliveries_raw WHERE delivery_id IS NOT NULL
) WHERE rn = 1
"""

APPROX_DAILY_KPI_SQL = f"""
SELECT date, CAST(total_orders AS DOUBLE) AS total_orders, CAST(total_deliveries AS DOUBLE) AS total_deliveries,
       on_time_delivery_rate, avg_delivery_delay_days
FROM ({DAILY_KPI_SQL}) k ORDER BY date
"""

FEED_HEALTH_DAILY_SQL = f"""
SELECT CAST(ingested_at AS DATE) AS landing_date, 'factory_orders_raw' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS missing_id_rows,
       count(*) FILTER (WHERE quantity <= 0) AS invalid_quantity_rows,
       count(*) FILTER (WHERE ({_ts('order_date')}) IS NULL) AS bad_time_rows,
       count(*) FILTER (WHERE {ORDER_STATUS_SQL} = 'UNKNOWN') AS unknown_status_rows
FROM factory_orders_raw GROUP BY 1
UNION ALL
SELECT CAST(ingested_at AS DATE), 'factory_deliveries_raw', count(*),
       count(*) FILTER (WHERE delivery_id IS NULL),
       count(*) FILTER (WHERE delivered_quantity <= 0),
       count(*) FILTER (WHERE ({_ts('delivery_date')}) IS NULL),
       count(*) FILTER (WHERE {DELIVERY_STATUS_SQL} = 'UNKNOWN')
FROM factory_deliveries_raw GROUP BY 1
"""

INACTIVE_SUPPLIER_ORDERS_SQL = f"""
SELECT o.order_id, o.supplier_id, s.supplier_name, o.order_date, s.is_active, s.onboarded_at,
       CASE WHEN NOT s.is_active THEN 'inactive_supplier' ELSE 'before_onboarding' END AS reason
FROM ({CLEAN_ORDERS_SQL}) o JOIN factory_suppliers s ON s.supplier_id = o.supplier_id
WHERE NOT s.is_active OR o.order_date < s.onboarded_at
"""


def _tokens_nulled(table: str, columns: list[tuple[str, str]]) -> str:
    """Rows of ``table`` with every string value equal to a missing-value token made null."""
    from plantpulse.sources.csv import NA_TOKENS

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    cols = [
        f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}" if t == "string" else c for c, t in columns
    ]
    return f"SELECT {', '.join(cols)} FROM {table}"


INGEST_ORDERS_CSV_SQL = _tokens_nulled(
    "factory_orders_raw",
    [("order_id", "string"), ("plant_id", "string"), ("supplier_id", "string"), ("material_id", "string"),
     ("order_date", "string"), ("expected_delivery_date", "string"), ("quantity", "bigint"), ("status", "string"),
     ("updated_at", "string"), ("feed_offset", "bigint"), ("ingested_at", "timestamp")],
)

INGEST_DELIVERIES_CSV_SQL = _tokens_nulled(
    "factory_deliveries_raw",
    [("delivery_id", "string"), ("order_id", "string"), ("delivery_date", "string"),
     ("delivered_quantity", "bigint"), ("delivery_status", "string"), ("updated_at", "string"),
     ("feed_offset", "bigint"), ("ingested_at", "timestamp")],
)

DAILY_KPI_BY_REGION_SQL = f"""
SELECT region, order_day AS date, total_orders, total_deliveries, on_time_delivery_rate,
       avg_delivery_delay_days
FROM ({kpi_sql('region, order_day', "(SELECT p.*, pl.region FROM (" + PREPARED_ORDERS_SQL + ") p LEFT JOIN factory_plants pl ON pl.plant_id = p.plant_id WHERE p.order_day IS NOT NULL)")}) k
ORDER BY region, date
"""

ORDER_FULFILLMENT_SQL = f"""
SELECT order_id, plant_id, supplier_id, order_day, quantity, CAST(sum(has_delivery) AS BIGINT) AS deliveries,
       CAST(coalesce(sum(delivered_quantity), 0) AS BIGINT) AS delivered_quantity,
       CAST(quantity - coalesce(sum(delivered_quantity), 0) AS BIGINT) AS open_quantity,
       max(delivery_date) AS last_delivery_date,
       CAST(coalesce(sum(delivered_quantity) FILTER (WHERE on_time_flag = 1), 0) >= quantity AS INTEGER) AS on_time_in_full
FROM ({PREPARED_ORDERS_SQL}) p GROUP BY order_id, plant_id, supplier_id, order_day, quantity
"""

SUPPLIER_LEAD_TIME_ADHERENCE_SQL = f"""
WITH o AS (
  SELECT c.supplier_id, date_diff('day', CAST(order_date AS DATE), CAST(expected_delivery_date AS DATE)) AS promised,
         m.lead_time_days AS standard
  FROM ({CLEAN_ORDERS_SQL}) c LEFT JOIN factory_materials m ON m.material_id = c.material_id
),
k AS (
  SELECT supplier_id, count(*) AS total_orders, count(standard) AS compared_orders,
         count(*) FILTER (WHERE promised < standard) AS shorter_orders
  FROM o GROUP BY supplier_id
)
SELECT k.supplier_id, s.supplier_name, total_orders, compared_orders, shorter_orders,
       CASE WHEN compared_orders > 0 THEN round_even(shorter_orders / compared_orders * 10000.0, 0) / 10000.0 END AS shorter_share
FROM k LEFT JOIN factory_suppliers s ON s.supplier_id = k.supplier_id
"""

ORDER_CHANGE_HISTORY_SQL = f"""
WITH m AS (
  SELECT *, row(plant_id, supplier_id, material_id, order_date, expected_delivery_date, quantity, standard) AS v
  FROM (
    SELECT *, {ORDER_STATUS_SQL} AS standard, row_number() OVER (PARTITION BY feed_offset) AS copy
    FROM ({SOURCE_ORDERS_SQL}) s WHERE order_id IS NOT NULL
  ) WHERE copy = 1
),
c AS (
  SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS starts
  FROM m WINDOW w AS (PARTITION BY order_id ORDER BY feed_offset)
)
SELECT order_id, row_number() OVER w AS version, plant_id, supplier_id, material_id, order_date,
       expected_delivery_date, quantity, standard AS status, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to, lead(feed_offset) OVER w IS NULL AS is_current
FROM c WHERE starts WINDOW w AS (PARTITION BY order_id ORDER BY feed_offset)
"""


def _outcomes(table: str, key: str, rejects: str, outcomes: list[str], last: str) -> str:
    """Rows of ``table`` by the first outcome that applies, with ``last`` for valid messages."""
    names = ", ".join(f"('{o}')" for o in outcomes)
    return f"""
SELECT '{table}' AS table_name, n.outcome, count(r.outcome) AS rows
FROM (VALUES {names}) n(outcome) LEFT JOIN (
  SELECT CASE WHEN copy > 1 THEN 'replay' WHEN {key} IS NOT NULL AND feed_offset < newest THEN 'superseded'
              WHEN feed_offset IN (SELECT feed_offset FROM ({rejects}) x) THEN 'rejected' ELSE {last} END AS outcome
  FROM (SELECT *, row_number() OVER (PARTITION BY feed_offset) AS copy,
               max(feed_offset) OVER (PARTITION BY {key}) AS newest FROM {table}) t
) r ON r.outcome = n.outcome GROUP BY n.outcome
"""


FEED_RECONCILIATION_REPORT_SQL = (
    _outcomes("factory_orders_raw", "order_id", ORDER_REJECTS_SQL, ["replay", "superseded", "rejected", "prepared"], "'prepared'")
    + " UNION ALL "
    + _outcomes(
        "factory_deliveries_raw",
        "delivery_id",
        DELIVERY_REJECTS_SQL,
        ["replay", "superseded", "rejected", "order_missing", "order_invalid", "prepared"],
        "CASE WHEN order_id NOT IN (SELECT order_id FROM factory_orders_raw WHERE order_id IS NOT NULL) THEN 'order_missing' "
        f"WHEN order_id NOT IN (SELECT order_id FROM ({CLEAN_ORDERS_SQL}) o) THEN 'order_invalid' ELSE 'prepared' END",
    )
)

_KPI_OF_ROWS = """count(DISTINCT order_id) AS total_orders, count(DISTINCT delivery_id) AS total_deliveries,
       round_even(avg(on_time_flag) * 1e4, 0) / 1e4 + 0.0 AS on_time_delivery_rate,
       round_even(avg(delivery_delay_days) * 1e2, 0) / 1e2 + 0.0 AS avg_delivery_delay_days"""

DASHBOARD_KPI_SQL = f"WITH p AS ({PREPARED_ORDERS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{scope}' AS scope, {member} AS member_id, '{grain}' AS grain, CAST({period} AS DATE) AS period_start, {_KPI_OF_ROWS} FROM p GROUP BY ALL"
    for scope, member in [("all", "CAST(NULL AS VARCHAR)"), ("plant", "plant_id"), ("supplier", "supplier_id"), ("material", "material_id")]
    for grain, period in [("all", "NULL"), ("month", "date_trunc('month', order_day)"), ("day", "order_day")]
)

ACTIVE_SUPPLIERS_30_DAYS_SQL = f"""
WITH o AS (SELECT CAST(order_date AS DATE) AS day, supplier_id, material_id FROM ({CLEAN_ORDERS_SQL}) c),
     d AS (SELECT DISTINCT day AS date FROM o)
SELECT date, count(*) AS total_orders, CAST(count(DISTINCT supplier_id) AS DOUBLE) AS active_suppliers,
       CAST(count(DISTINCT material_id) AS DOUBLE) AS active_materials
FROM d JOIN o ON o.day BETWEEN d.date - 29 AND d.date GROUP BY date
"""

DAILY_ORDER_BACKLOG_SQL = f"""
WITH p AS MATERIALIZED ({PREPARED_ORDERS_SQL}),
     o AS (SELECT DISTINCT order_id, plant_id, quantity, order_day, CAST(expected_delivery_date AS DATE) AS due FROM p),
     d AS (SELECT order_id, delivered_quantity AS units, greatest(CAST(delivery_date AS DATE), order_day) AS came FROM p WHERE has_delivery = 1),
     days AS (SELECT DISTINCT order_day AS date FROM o),
     plants AS (SELECT DISTINCT plant_id FROM o),
     states AS (SELECT o.order_id, plant_id, quantity, due, date, count(came) AS deliveries, coalesce(sum(units), 0) AS delivered
                FROM o JOIN days ON order_day <= date LEFT JOIN d ON d.order_id = o.order_id AND came <= date GROUP BY ALL)
SELECT plants.plant_id, days.date, count(*) FILTER (deliveries = 0) AS waiting_orders,
       count(*) FILTER (deliveries = 0 AND due < days.date) AS overdue_orders,
       CAST(coalesce(sum(greatest(quantity - delivered, 0)), 0) AS BIGINT) AS open_units
FROM plants CROSS JOIN days LEFT JOIN states ON states.plant_id IS NOT DISTINCT FROM plants.plant_id AND states.date = days.date
GROUP BY ALL
"""

UNMATCHED_IDS_SQL = f"""
WITH received AS (SELECT 'order_id' AS link, order_id AS id FROM factory_deliveries_raw
                  UNION ALL SELECT 'plant_id', plant_id FROM factory_orders_raw
                  UNION ALL SELECT 'supplier_id', supplier_id FROM factory_orders_raw
                  UNION ALL SELECT 'material_id', material_id FROM factory_orders_raw),
     known AS (SELECT DISTINCT 'order_id' AS link, order_id AS id FROM factory_orders_raw WHERE order_id IS NOT NULL
               UNION ALL SELECT 'plant_id', plant_id FROM factory_plants
               UNION ALL SELECT 'supplier_id', supplier_id FROM factory_suppliers
               UNION ALL SELECT 'material_id', material_id FROM factory_materials),
     lost AS (SELECT link, id, count(*) AS n FROM received r WHERE id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM known k WHERE k.link = r.link AND k.id = r.id) GROUP BY ALL)
SELECT lost.link, lost.id AS received_id, CASE WHEN count(k.id) = 1 THEN min(k.id) END AS matched_id,
       count(k.id) AS candidates, n AS rows
FROM lost LEFT JOIN known k ON k.link = lost.link AND {_norm('k.id')} = {_norm('lost.id')}
GROUP BY lost.link, lost.id, n
"""
