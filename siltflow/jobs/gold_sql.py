"""DuckDB SQL queries that define the expected results of the gold jobs."""

from siltflow.jobs import shared_sql as shared

REPORTABLE_ORDERS_SQL = f"""
WITH {shared.ORDERS_CTE}
SELECT order_id, order_date, order_timestamp, customer_id, country_code, amount, notifications FROM reportable
"""

LATEST_STATUS_SQL = f"""
WITH {shared.LATEST_STATUS_CTE}
SELECT order_id, status, status_timestamp, {shared.PROCESSING_TIME}, source_file FROM latest
"""

DAILY_METRICS_SQL = f"""
WITH {shared.ORDERS_CTE}
SELECT {shared.DAILY_METRICS_COLUMNS} FROM reportable GROUP BY order_date ORDER BY order_date NULLS FIRST
"""

ORDER_INFO_SQL = f"WITH {shared.ORDER_INFO_CTE} SELECT * FROM order_info"

DELIVERED_ORDERS_SQL = f"{ORDER_INFO_SQL} WHERE status = 'DELIVERED'"

CANCELLED_ORDERS_SQL = f"{ORDER_INFO_SQL} WHERE status = 'CANCELLED'"

RESTATED_DAILY_METRICS_SQL = f"""
WITH {shared.ORDERS_CTE}
SELECT {shared.DAILY_METRICS_COLUMNS}, count(*) FILTER (batch_no <= 6) AS orders_before,
       CASE orders_before WHEN 0 THEN 'new' WHEN total_orders THEN 'unchanged' ELSE 'restated' END AS change_type
FROM reportable GROUP BY order_date
"""

REPAIRED_DAILY_METRICS_SQL = f"""
WITH {shared.ORDERS_CTE}
SELECT {shared.DAILY_METRICS_COLUMNS}, count(*) FILTER (notifications IN ('Y', 'N')) AS orders_before
FROM silver_orders
WHERE amount > 0 AND upper(trim(notifications, ' ')) IN ('Y', 'YES', 'Ｙ', 'N', 'NO', 'Ｎ')
GROUP BY order_date
"""

CHANGED_ORDER_INFO_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.LATEST_STATUS_CTE}, {shared.build_latest_status_cte("earlier", "batch_no <= 6")}
SELECT order_id, customer_id, country_name, amount, if(o.batch_no <= 6, earlier.status, NULL) AS previous_status,
       latest.status, latest.status_timestamp, if(o.batch_no <= 6, 'updated', 'inserted') AS change_type
FROM silver_orders o
LEFT JOIN ref_countries USING (country_code) LEFT JOIN latest USING (order_id) LEFT JOIN earlier USING (order_id)
WHERE o.batch_no > 6 OR latest.status IS DISTINCT FROM earlier.status
   OR latest.status_timestamp IS DISTINCT FROM earlier.status_timestamp
"""
