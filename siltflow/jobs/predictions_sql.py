"""DuckDB SQL queries for the data used to train and evaluate the models."""

from siltflow.jobs import shared_sql as shared

STATUS_TRANSITION_PAIRS_SQL = (
    f"WITH {shared.STATUS_TRANSITIONS_CTE} SELECT from_status, to_status FROM moves"
)

LABELLED_ORDERS_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.LATEST_STATUS_CTE}
SELECT DISTINCT ON (order_id)
    order_id, o.batch_no, amount, CASE status WHEN 'CANCELLED' THEN true WHEN 'DELIVERED' THEN false END AS cancelled
FROM reportable o LEFT JOIN latest USING (order_id)
WHERE order_id IS NOT NULL
ORDER BY order_id, o.batch_no, amount
"""

DELIVERY_HOURS_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.STATUSES_CTE},
deliveries AS (
    SELECT order_id, min(status_timestamp) AS delivered_at FROM silver_statuses WHERE status = 'DELIVERED' GROUP BY 1
)
SELECT DISTINCT ON (order_id)
    order_id, batch_no, country_code,
    CASE WHEN delivered_at >= order_timestamp THEN (epoch_us(delivered_at) - epoch_us(order_timestamp)) / 3.6e9 END
        AS actual_hours
FROM silver_orders LEFT JOIN deliveries USING (order_id)
WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL
ORDER BY order_id, order_timestamp, batch_no, country_code NULLS FIRST
"""

CUSTOMER_TOTALS_SQL = f"""
WITH {shared.ORDERS_CTE}
SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
       count(*) AS total_orders, sum(amount) AS total_amount
FROM reportable WHERE order_date IS NOT NULL GROUP BY customer_id
"""
