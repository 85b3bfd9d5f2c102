"""DuckDB reference queries that define the expected output of the silver jobs."""

from siltflow.jobs import shared_sql as shared

SILVER_ORDERS_SQL = f"""
WITH {shared.ORDERS_CTE}
SELECT order_id, order_timestamp, customer_id, country_code, amount, notifications, {shared.PROCESSING_TIME},
       source_file, order_date
FROM silver_orders
"""

SILVER_STATUSES_SQL = f"""
WITH {shared.STATUSES_CTE}
SELECT order_id, status, status_timestamp, {shared.PROCESSING_TIME}, source_file FROM silver_statuses
"""

ENRICHED_ORDERS_SQL = f"""
WITH {shared.ORDERS_CTE}
SELECT order_id, order_timestamp, order_date, customer_id, country_code, country_name, capital, amount,
       notifications, {shared.PROCESSING_TIME}, source_file
FROM silver_orders LEFT JOIN ref_countries USING (country_code)
"""

_RULE_RESULTS_CTE = """
verdicts AS (
    SELECT 'orders_silver' AS dataset, order_id, batch_no, source_file, notifications AS checked_value,
           'valid_notifications' AS warn_rule, (notifications IN ('Y', 'N')) IS NOT TRUE AS warned,
           'valid_customer_id' AS drop_rule, customer_id IS NULL AS dropped
    FROM raw_orders
    UNION ALL
    SELECT 'status_silver', order_id, batch_no, source_file, status,
           'known_status', (status IN ('CREATED', 'SHIPPED', 'DELIVERED', 'CANCELLED')) IS NOT TRUE,
           'valid_order_id', order_id IS NULL
    FROM raw_status
)"""

RULE_COUNTS_SQL = f"""
WITH {_RULE_RESULTS_CTE}
SELECT dataset, warn_rule AS expectation, batch_no, 'warn' AS rule_action,
       count(*) FILTER (NOT warned) AS passed, count(*) FILTER (warned) AS failed
FROM verdicts GROUP BY ALL
UNION ALL
SELECT dataset, drop_rule, batch_no, 'drop', count(*) FILTER (NOT dropped), count(*) FILTER (dropped)
FROM verdicts GROUP BY ALL
"""

VIOLATING_ROWS_SQL = f"""
WITH {_RULE_RESULTS_CTE}
SELECT dataset, order_id, batch_no, source_file, checked_value,
       array_to_string(list_sort([if(warned, warn_rule, NULL), if(dropped, drop_rule, NULL)]), ',') AS violated,
       dropped
FROM verdicts WHERE warned OR dropped
"""

STRICT_LOAD_OUTCOMES_SQL = """
WITH batches AS (
    SELECT batch_no, count(*) AS input_rows, count(*) FILTER ((notifications IN ('Y', 'N')) IS NOT TRUE) AS violations
    FROM raw_orders GROUP BY batch_no
),
running AS (SELECT *, sum(violations) OVER (ORDER BY batch_no) AS so_far FROM batches)
SELECT batch_no, input_rows, violations,
       CASE so_far WHEN 0 THEN 'stored' WHEN violations THEN 'failed' ELSE 'not_run' END AS outcome,
       if(so_far = 0, input_rows, 0) AS stored_rows
FROM running
"""
