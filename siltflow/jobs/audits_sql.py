"""DuckDB SQL queries that define the expected results of the audit jobs."""

from siltflow.jobs import shared_sql as shared

DROPPED_ROWS_BY_LAYER_SQL = """
WITH judged AS (
    SELECT batch_no, amount, customer_id IS NOT NULL AS silver, silver AND (amount > 0) IS TRUE AS priced,
           priced AND (notifications IN ('Y', 'N')) IS TRUE AS gold
    FROM raw_orders
)
SELECT batch_no, count(*) AS bronze_rows, count(*) FILTER (NOT silver) AS no_customer_rows,
       count(*) FILTER (silver) AS silver_rows, count(*) FILTER (silver AND NOT priced) AS bad_amount_rows,
       count(*) FILTER (priced AND NOT gold) AS bad_flag_rows, count(*) FILTER (gold) AS gold_rows,
       coalesce(sum(amount) FILTER (gold), 0) AS gold_amount,
       coalesce(sum(amount) FILTER (NOT gold AND amount > 0), 0) AS lost_amount
FROM judged GROUP BY batch_no
"""

_WATERMARKS_CTE = f"""{shared.ORDERS_CTE}, {shared.STATUSES_CTE},
arrivals AS (
    SELECT 'orders' AS feed, batch_no, order_timestamp AS happened FROM silver_orders
    UNION ALL SELECT 'status', batch_no, status_timestamp FROM silver_statuses
),
marks AS (
    SELECT batch_no,
           (SELECT max(order_timestamp) FROM silver_orders o WHERE o.batch_no < b.batch_no) AS by_orders,
           (SELECT max(status_timestamp) FROM silver_statuses s WHERE s.batch_no < b.batch_no) AS by_statuses
    FROM (SELECT DISTINCT batch_no FROM arrivals) b
),
watermarks AS (
    SELECT batch_no, least(by_orders, by_statuses) AS frontier, frontier - INTERVAL 48 HOURS AS watermark_at
    FROM marks WHERE by_orders IS NOT NULL AND by_statuses IS NOT NULL
)"""

DROPPED_ROWS_BY_WATERMARK_DELAY_SQL = f"""
WITH {_WATERMARKS_CTE}
SELECT feed, allowed_hours, count(happened) AS timed_rows,
       count(*) FILTER (happened <= frontier - to_hours(allowed_hours)) AS late_rows,
       late_rows / nullif(timed_rows, 0) AS late_share
FROM (SELECT *, unnest([1, 6, 24, 48, 96, 168, 336, 672]) AS allowed_hours FROM arrivals)
LEFT JOIN watermarks USING (batch_no)
GROUP BY feed, allowed_hours
"""

LATE_ROW_COUNTS_SQL = f"""
WITH {_WATERMARKS_CTE}
SELECT feed, batch_no, watermark_at, count(*) AS row_count, count(*) - count(happened) AS untimed_rows,
       count(*) FILTER (happened <= watermark_at) AS late_rows,
       epoch_us(watermark_at) - epoch_us(min(happened) FILTER (happened <= watermark_at)) AS max_lateness_us
FROM arrivals LEFT JOIN watermarks USING (batch_no)
GROUP BY feed, batch_no, watermark_at
"""

DUPLICATE_ORDERS_SQL = """
SELECT order_id, count(*) AS row_count,
       count(DISTINCT (order_id, order_timestamp, customer_id, country_code, amount, notifications)) AS variants,
       count(DISTINCT source_file) AS file_count, min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""


def _missing_references_sql(
    check_name: str, table: str, column: str, ref_table: str, ref_column: str
) -> str:
    return f"""
SELECT '{check_name}' AS check_name, {column}::VARCHAR AS missing_value, count(*) AS row_count,
       min(batch_no) AS first_batch_no
FROM {table} m
WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ref_table} t WHERE t.{ref_column} = m.{column})
GROUP BY {column}
"""


MISSING_REFERENCES_SQL = "UNION ALL".join(
    [
        _missing_references_sql(
            "order_country",
            "raw_orders",
            "country_code",
            "ref_countries",
            "country_code",
        ),
        _missing_references_sql(
            "customer_country",
            "raw_customers_cdc",
            "country",
            "ref_countries",
            "country_code",
        ),
        _missing_references_sql(
            "order_customer",
            "raw_orders",
            "customer_id",
            "raw_customers_cdc",
            "customer_id",
        ),
        _missing_references_sql(
            "status_order", "raw_status", "order_id", "raw_orders", "order_id"
        ),
    ]
)

UNMATCHED_STATUSES_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.STATUSES_CTE},
placed AS (SELECT order_id, min(order_timestamp) AS earliest FROM silver_orders GROUP BY order_id)
SELECT s.order_id, status, status_timestamp,
       CASE WHEN placed.order_id IS NULL THEN 'no_order'
            WHEN status_timestamp < earliest THEN 'before_order'
            WHEN status_timestamp >= earliest THEN 'after_window' ELSE 'no_time' END AS reason
FROM silver_statuses s LEFT JOIN placed ON placed.order_id = s.order_id
WHERE NOT EXISTS (
    SELECT 1 FROM silver_orders o
    WHERE o.order_id = s.order_id AND status_timestamp BETWEEN order_timestamp AND order_timestamp + INTERVAL 24 HOURS
)
"""

OUT_OF_ORDER_CHANGES_SQL = """
WITH arrivals AS (
    SELECT customer_id, sequence, batch_no, bool_or(coalesce(operation = 'DELETE', false)) AS deletes
    FROM raw_customers_cdc GROUP BY ALL
)
SELECT DISTINCT ON (late.customer_id, late.sequence, late.batch_no)
    late.customer_id, late.sequence, late.batch_no, seen.sequence AS highest_seen, seen.deletes AS behind_delete
FROM arrivals late
JOIN arrivals seen
  ON seen.customer_id = late.customer_id AND seen.batch_no < late.batch_no AND seen.sequence > late.sequence
ORDER BY late.customer_id, late.sequence, late.batch_no, seen.sequence DESC, seen.deletes DESC
"""

CHANGE_FEED_HEALTH_SQL = """
WITH slots AS (
    SELECT customer_id, sequence, count(*) AS copies,
           count(DISTINCT (sequence, operation, name, country, email)) AS variants,
           bool_or(coalesce(operation = 'INSERT', false)) AS inserts,
           lag(sequence) OVER (PARTITION BY customer_id ORDER BY sequence) AS previous
    FROM raw_customers_cdc WHERE sequence IS NOT NULL GROUP BY customer_id, sequence
),
totals AS (
    SELECT customer_id, count(*) AS changes, count(*) - count(sequence) AS unsequenced
    FROM raw_customers_cdc GROUP BY customer_id
)
SELECT t.customer_id, changes, unsequenced, coalesce(sum(copies - variants), 0)::BIGINT AS repeats,
       count(*) FILTER (variants > 1) AS conflicts, count(*) FILTER (sequence::HUGEINT - previous > 1) AS gaps,
       coalesce(arg_min(inserts, sequence), false) AS starts_with_insert
FROM totals t LEFT JOIN slots s ON s.customer_id IS NOT DISTINCT FROM t.customer_id
GROUP BY t.customer_id, changes, unsequenced
"""

HOT_KEYS_SQL = """
WITH mentions AS (
    SELECT 'status' AS feed, order_id AS key_value FROM raw_status
    UNION ALL SELECT 'orders', customer_id FROM raw_orders
    UNION ALL SELECT 'customers_cdc', customer_id FROM raw_customers_cdc
)
SELECT feed, key_value, count(*) AS estimated_rows, sum(count(*)) OVER (PARTITION BY feed)::BIGINT AS feed_rows
FROM mentions WHERE key_value IS NOT NULL GROUP BY feed, key_value
QUALIFY 100 * estimated_rows >= feed_rows
"""

LATEST_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY logged_at DESC, event_id DESC)::INT AS row_no, event_id, run_id,
       logged_at AT TIME ZONE 'UTC' AS logged_at, severity, event_type, dataset, message, rows_written
FROM refresh_events ORDER BY row_no LIMIT 100
"""

QUALITY_TREND_SQL = """
WITH counts AS (
    SELECT (logged_at AT TIME ZONE 'UTC')::DATE AS log_date, dataset, run_id, unnest(expectations) AS outcome
    FROM refresh_events
),
days AS (
    SELECT log_date, dataset, outcome.expectation AS expectation, count(DISTINCT run_id) AS runs,
           coalesce(sum(outcome.passed), 0)::BIGINT AS passed, coalesce(sum(outcome.failed), 0)::BIGINT AS failed
    FROM counts WHERE outcome IS NOT NULL GROUP BY ALL
)
SELECT *, failed / nullif(passed + failed, 0) AS failure_rate FROM days
"""

RUN_OUTCOMES_SQL = """
SELECT run_id, min(logged_at) AT TIME ZONE 'UTC' AS started_at,
       epoch_us(max(logged_at)) - epoch_us(min(logged_at)) AS duration_us,
       CASE WHEN 'run_failed' IN list(event_type) THEN 'failed'
            WHEN 'run_completed' IN list(event_type) THEN 'completed' ELSE 'unfinished' END AS outcome,
       count(*) FILTER (event_type = 'flow_completed') AS flows_completed,
       coalesce(sum(rows_written) FILTER (event_type = 'flow_completed'), 0)::BIGINT AS rows_written,
       first(dataset ORDER BY logged_at, event_id) FILTER (event_type = 'flow_failed') AS failed_dataset
FROM refresh_events GROUP BY run_id
"""
