"""DuckDB reference queries that define the expected output of the refresh jobs."""

from siltflow.jobs import shared_sql as shared

_DATASET_SIZES_CTE = f"""{shared.ORDER_INFO_CTE}, {shared.DEDUPLICATED_CHANGES_CTE}, {shared.ORDER_STATUS_PAIRS_CTE},
sizes(dataset, quality, row_count) AS (
    SELECT 'orders_bronze', 'bronze', count(*) FROM raw_orders
    UNION ALL SELECT 'status_bronze', 'bronze', count(*) FROM raw_status
    UNION ALL SELECT 'customers_cdc_bronze', 'bronze', count(*) FROM raw_customers_cdc
    UNION ALL SELECT 'orders_strict_validation', NULL, count(*) FROM raw_orders
    UNION ALL SELECT 'orders_silver', 'silver', count(*) FROM silver_orders
    UNION ALL SELECT 'status_silver', 'silver', count(*) FROM silver_statuses
    UNION ALL SELECT 'orders_enriched_silver', 'silver', count(*) FROM silver_orders
    UNION ALL SELECT 'customers_scd1', 'silver', count(*) FROM winners WHERE NOT deleted AND end_at IS NULL
    UNION ALL SELECT 'customers_scd2', 'silver', count(*) FROM winners WHERE NOT deleted
    UNION ALL SELECT 'order_status_events_streaming', 'silver', count(*) FROM pairs
    UNION ALL SELECT 'gold_orders_by_date', 'gold', count(*) FROM (SELECT DISTINCT order_date FROM reportable)
    UNION ALL SELECT 'full_order_info_gold', 'gold', count(*) FROM order_info
    UNION ALL SELECT 'delivered_orders_gold', 'gold', count(*) FROM order_info WHERE status = 'DELIVERED'
    UNION ALL SELECT 'cancelled_orders_gold', 'gold', count(*) FROM order_info WHERE status = 'CANCELLED'
)"""

DATASET_OVERVIEW_SQL = f"""
WITH {_DATASET_SIZES_CTE}
SELECT dataset, quality, if(quality = 'gold', 'materialized_view', 'streaming_table') AS kind, row_count FROM sizes
"""

SQL_DATASET_SIZES_SQL = f"""
WITH {_DATASET_SIZES_CTE}
SELECT dataset, row_count FROM sizes
WHERE dataset NOT IN ('status_bronze', 'status_silver', 'customers_cdc_bronze', 'orders_strict_validation')
"""

SIZES_BY_WAVE_SQL = f"""
WITH early_orders AS (SELECT * FROM raw_orders WHERE batch_no <= 6),
early_status AS (SELECT * FROM raw_status WHERE batch_no <= 6),
early_customers_cdc AS (SELECT * FROM raw_customers_cdc WHERE batch_no <= 6),
early AS (WITH {_DATASET_SIZES_CTE.replace("raw_", "early_")} SELECT * FROM sizes),
whole AS (WITH {_DATASET_SIZES_CTE} SELECT * FROM sizes)
SELECT dataset, early.row_count AS rows_first, whole.row_count AS rows_second, whole.row_count AS rows_idle
FROM early JOIN whole USING (dataset)
WHERE dataset <> 'order_status_events_streaming'
"""

PUBLISHED_SIZES_SQL = f"""
WITH {shared.ORDER_INFO_CTE}, {shared.UPDATED_COUNTRIES_CTE},
changed AS (
    SELECT country_code FROM updated_countries u JOIN ref_countries c USING (country_code)
    WHERE u.capital IS DISTINCT FROM c.capital
),
gold AS (SELECT status FROM order_info JOIN changed USING (country_code)),
renewed(dataset, new_capital_rows) AS (
    SELECT 'orders_enriched_silver', count(*) FROM silver_orders JOIN changed USING (country_code) WHERE batch_no > 6
    UNION ALL SELECT 'full_order_info_gold', count(*) FROM gold
    UNION ALL SELECT 'delivered_orders_gold', count(*) FROM gold WHERE status = 'DELIVERED'
    UNION ALL SELECT 'cancelled_orders_gold', count(*) FROM gold WHERE status = 'CANCELLED'
)
SELECT * EXCLUDE (rows_idle) FROM ({SIZES_BY_WAVE_SQL}) LEFT JOIN renewed USING (dataset)
"""

SIZES_BEFORE_AND_AFTER_PURGE_SQL = f"""
WITH {shared.build_deduplicated_changes_cte("raw_customers_cdc", "known", "batch_no <= 6")},
purged AS (SELECT customer_id FROM known WHERE deleted AND end_at IS NULL),
kept_orders AS (SELECT * FROM raw_orders ANTI JOIN purged USING (customer_id)),
kept_status AS (SELECT * FROM raw_status),
kept_customers_cdc AS (SELECT * FROM raw_customers_cdc ANTI JOIN purged USING (customer_id))
SELECT dataset, everyone.rows_first AS rows_before, kept.rows_first AS rows_after_purge, kept.rows_second AS rows_final
FROM ({SIZES_BY_WAVE_SQL}) everyone JOIN ({SIZES_BY_WAVE_SQL.replace("raw_", "kept_")}) kept USING (dataset)
"""

RECOVERED_BATCHES_SQL = """
SELECT batch_no, bool_or(NOT valid) AS replaced, count(*) AS bronze_rows_before,
       count(*) FILTER (valid) AS landed_rows, count(*) FILTER (valid) AS strict_rows
FROM (SELECT batch_no, coalesce(notifications IN ('Y', 'N'), false) AS valid FROM raw_orders)
GROUP BY batch_no
"""

SIZES_BY_BATCH_SQL = f"""
WITH {_DATASET_SIZES_CTE}
SELECT dataset, NULL::INT AS batch_no, row_count FROM sizes
WHERE dataset IN ('customers_scd1', 'customers_scd2', 'gold_orders_by_date', 'full_order_info_gold')
UNION ALL SELECT 'orders_bronze', batch_no, count(*) FROM raw_orders GROUP BY batch_no
UNION ALL SELECT 'status_bronze', batch_no, count(*) FROM raw_status GROUP BY batch_no
UNION ALL SELECT 'customers_cdc_bronze', batch_no, count(*) FROM raw_customers_cdc GROUP BY batch_no
UNION ALL SELECT 'orders_silver', batch_no, count(*) FROM silver_orders GROUP BY batch_no
UNION ALL SELECT 'orders_enriched_silver', batch_no, count(*) FROM silver_orders GROUP BY batch_no
UNION ALL SELECT 'status_silver', batch_no, count(*) FROM silver_statuses GROUP BY batch_no
"""

REBUILT_ORDERS_BY_COUNTRY_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.UPDATED_COUNTRIES_CTE}
SELECT country_code, country_name, capital, count(*) AS row_count
FROM silver_orders LEFT JOIN updated_countries USING (country_code)
GROUP BY ALL
"""

DAILY_METRICS_FROM_LINES_SQL = f"""
WITH {shared.ORDER_RECORDS_CTE}, {shared.build_silver_orders_cte("order_records")}
SELECT {shared.DAILY_METRICS_COLUMNS} FROM reportable GROUP BY order_date
"""

CUSTOMER_HISTORY_FROM_LINES_SQL = f"""
WITH {shared.CHANGE_RECORDS_CTE}, {shared.build_deduplicated_changes_cte("change_records")}
{shared.CUSTOMER_HISTORY_SELECT}
"""

STALE_AND_FRESH_CAPITALS_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.UPDATED_COUNTRIES_CTE},
affected AS (
    SELECT order_id, country_code, batch_no, original.capital AS stale, updated.capital AS fresh
    FROM silver_orders
    LEFT JOIN ref_countries original USING (country_code)
    LEFT JOIN updated_countries updated USING (country_code)
    WHERE country_code IN (SELECT country_code FROM country_updates)
)
SELECT 'MATERIALIZED_VIEW' AS dataset, order_id, country_code, fresh AS capital FROM affected
UNION ALL SELECT 'STREAMING_TABLE', order_id, country_code, if(batch_no <= 6, stale, fresh) FROM affected
ORDER BY order_id NULLS FIRST, dataset
"""

DRIFTED_CAPITALS_SQL = f"""
SELECT country_code, capital, count(*) FILTER (dataset = 'STREAMING_TABLE') AS streaming_table_rows,
       count(*) FILTER (dataset = 'MATERIALIZED_VIEW') AS materialized_view_rows
FROM ({STALE_AND_FRESH_CAPITALS_SQL})
GROUP BY country_code, capital HAVING streaming_table_rows <> materialized_view_rows
"""
