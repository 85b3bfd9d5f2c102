"""DuckDB reference queries that define the expected results of the streaming jobs."""

from siltflow.jobs import shared_sql as shared


def _watermark(condition: str) -> str:
    return f"""(
    SELECT if(count(latest) = 2, min(latest) - INTERVAL 48 HOURS, NULL) FROM (
        SELECT max(order_timestamp) AS latest FROM silver_orders WHERE {condition}
        UNION ALL SELECT max(status_timestamp) FROM silver_statuses WHERE {condition}
    )
)"""


FIRST_DAY_PAIRS_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.STATUSES_CTE}, {shared.ORDER_STATUS_PAIRS_CTE}
SELECT * EXCLUDE (order_batch, status_batch) FROM pairs
"""

PAIRS_WITHIN_WATERMARK_SQL = f"""{FIRST_DAY_PAIRS_SQL}
WHERE (order_batch > 6 AND order_timestamp <= {_watermark("batch_no <= 6")}) IS NOT TRUE
  AND (status_batch > 6 AND status_timestamp <= {_watermark("batch_no <= 6")}) IS NOT TRUE
"""

STATUS_DELAYS_SQL = f"""
SELECT order_timestamp::DATE AS order_date, country_code, status, country_name, count(*) AS pair_count,
       count(*) FILTER (order_batch <= 6 AND status_batch <= 6) AS first_run_pairs,
       avg(status_delay_us) AS avg_delay_us, max(status_delay_us) AS max_delay_us
FROM ({PAIRS_WITHIN_WATERMARK_SQL.replace("EXCLUDE (order_batch, status_batch)", "")})
LEFT JOIN ref_countries USING (country_code)
GROUP BY ALL
"""

UNCONFIRMED_ORDERS_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.STATUSES_CTE},
due AS (
    SELECT order_id, order_timestamp, order_timestamp + INTERVAL 24 HOURS AS deadline, customer_id, amount
    FROM silver_orders
)
SELECT * FROM due
WHERE deadline < {_watermark("true")} AND NOT EXISTS (
    SELECT 1 FROM silver_statuses s
    WHERE s.order_id = due.order_id AND status_timestamp BETWEEN due.order_timestamp AND due.deadline
)
"""

CLOSED_DAYS_SQL = f"""
WITH {shared.ORDERS_CTE}
SELECT order_date, count(*) AS total_orders, sum(amount) AS total_amount, max(amount) AS max_order_amount
FROM reportable
WHERE order_date + INTERVAL 1 DAY <= (
    SELECT max(order_timestamp) - INTERVAL 48 HOURS FROM reportable
    WHERE order_timestamp <= (processing_time AT TIME ZONE 'UTC') + INTERVAL 14 HOURS
)
GROUP BY order_date
"""

ORDER_TIMELINE_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.STATUSES_CTE}
SELECT 'orders' AS flow_name, order_id, 'ORDERED' AS event_name, order_timestamp AS event_time, customer_id, amount
FROM silver_orders
UNION ALL SELECT 'status', order_id, status, status_timestamp, NULL, NULL FROM silver_statuses
"""

DISTINCT_ORDERS_SQL = (
    "SELECT DISTINCT * EXCLUDE (batch_no, source_file, processing_time) FROM raw_orders"
)

COUNTED_LATEST_STATUS_SQL = f"""
WITH {shared.LATEST_STATUS_CTE}
SELECT order_id, status, status_timestamp, event_count
FROM latest JOIN (SELECT order_id, count(*) AS event_count FROM raw_status GROUP BY order_id) USING (order_id)
"""

HOURLY_STATUS_COUNTS_SQL = f"""
WITH {shared.STATUSES_CTE}
SELECT date_trunc('hour', status_timestamp) AS hour_start,
       if(status IN ('CREATED', 'SHIPPED', 'DELIVERED', 'CANCELLED'), status, 'OTHER') AS status_group,
       count(*) AS event_count
FROM silver_statuses WHERE status_timestamp IS NOT NULL GROUP BY ALL
"""

ORDERS_WITH_KNOWN_CUSTOMER_SQL = f"""
WITH {shared.ORDERS_CTE},
known AS (
    SELECT DISTINCT ON (o.customer_id, o.batch_no)
        o.customer_id, o.batch_no, sequence, coalesce(operation = 'DELETE', false) AS deleted, country, email
    FROM (SELECT DISTINCT customer_id, batch_no FROM silver_orders) o
    JOIN raw_customers_cdc c ON c.customer_id = o.customer_id AND c.batch_no <= o.batch_no AND sequence IS NOT NULL
    ORDER BY o.customer_id, o.batch_no, sequence DESC, deleted DESC,
             name DESC NULLS LAST, country DESC NULLS LAST, email DESC NULLS LAST
)
SELECT order_id, customer_id, batch_no, amount,
       CASE deleted WHEN true THEN 'deleted' WHEN false THEN 'current' ELSE 'unknown' END AS customer_state,
       sequence AS customer_sequence, if(deleted, NULL, country) AS country, if(deleted, NULL, email) AS email
FROM silver_orders LEFT JOIN known USING (customer_id, batch_no)
"""
