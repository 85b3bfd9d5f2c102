"""DuckDB reference queries that define the expected output of the report jobs."""

from siltflow.jobs import shared_sql as shared

ORDERS_WITH_CURRENT_CUSTOMER_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.DEDUPLICATED_CHANGES_CTE}
SELECT order_id, customer_id, country_code, amount,
       CASE deleted WHEN true THEN 'deleted' WHEN false THEN 'current' ELSE 'unknown' END AS customer_state,
       if(deleted, NULL, name) AS name, if(deleted, NULL, country) AS country, if(deleted, NULL, email) AS email
FROM silver_orders LEFT JOIN (SELECT * FROM winners WHERE end_at IS NULL) USING (customer_id)
"""

ORDERS_WITH_POINT_IN_TIME_CUSTOMER_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.DEDUPLICATED_CHANGES_CTE},
timed AS (
    SELECT * FROM winners JOIN (
        SELECT customer_id, sequence, min(processing_time) AT TIME ZONE 'UTC' AS changed_at
        FROM raw_customers_cdc GROUP BY ALL
    ) USING (customer_id, sequence)
),
moments AS (
    SELECT DISTINCT customer_id, changed_at AS since,
           max(sequence) OVER (PARTITION BY customer_id ORDER BY changed_at) AS sequence
    FROM timed
),
in_force AS (
    SELECT o.*, if(order_timestamp IS NULL, NULL, m.sequence) AS sequence FROM silver_orders o
    ASOF LEFT JOIN moments m ON o.customer_id = m.customer_id AND o.order_timestamp >= m.since
)
SELECT order_id, order_timestamp, o.customer_id, amount,
       CASE WHEN o.sequence IS NULL THEN 'unknown' WHEN t.sequence IS NULL THEN 'deleted' ELSE 'active' END
           AS customer_state,
       t.sequence AS start_at, changed_at, name, country, email
FROM in_force o LEFT JOIN timed t ON o.customer_id = t.customer_id AND o.sequence = t.sequence AND NOT t.deleted
"""

DAILY_OUTCOMES_SQL = f"""
WITH {shared.ORDER_INFO_CTE}
SELECT order_date, country_code, country_name, count(*) AS total_orders,
       count(*) FILTER (status = 'DELIVERED') AS delivered_orders,
       count(*) FILTER (status = 'CANCELLED') AS cancelled_orders,
       total_orders - delivered_orders - cancelled_orders AS other_orders,
       coalesce(sum(amount) FILTER (status = 'DELIVERED'), 0) AS delivered_amount,
       cancelled_orders / total_orders AS cancellation_rate
FROM order_info GROUP BY order_date, country_code, country_name
"""

FULFILMENT_TIMES_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.STATUSES_CTE},
placed AS (SELECT order_id, min(order_timestamp) AS ordered_at FROM silver_orders WHERE order_id IS NOT NULL GROUP BY 1)
SELECT order_id, ordered_at,
       min(status_timestamp) FILTER (status = 'CREATED') AS created_at,
       min(status_timestamp) FILTER (status = 'SHIPPED') AS shipped_at,
       min(status_timestamp) FILTER (status = 'DELIVERED') AS delivered_at,
       min(status_timestamp) FILTER (status = 'CANCELLED') AS cancelled_at,
       epoch_us(shipped_at) - epoch_us(ordered_at) AS to_ship_us,
       epoch_us(delivered_at) - epoch_us(ordered_at) AS to_deliver_us
FROM placed LEFT JOIN silver_statuses USING (order_id) GROUP BY order_id, ordered_at
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {shared.STATUS_TRANSITIONS_CTE}
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
"""

BACKLOG_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.STATUSES_CTE},
openings AS (
    SELECT order_id, min(order_date) AS opens FROM silver_orders
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY order_id
),
closings AS (
    SELECT greatest(opens, min(status_timestamp)::DATE) AS closes FROM openings JOIN silver_statuses USING (order_id)
    WHERE status IN ('DELIVERED', 'CANCELLED') AND status_timestamp IS NOT NULL GROUP BY order_id, opens
),
days AS (
    SELECT backlog_date, count(*) FILTER (opening) AS opened, count(*) FILTER (NOT opening) AS closed
    FROM (SELECT opens AS backlog_date, true AS opening FROM openings UNION ALL SELECT closes, false FROM closings)
    GROUP BY backlog_date
)
SELECT *, sum(opened - closed) OVER (ORDER BY backlog_date)::BIGINT AS open_orders FROM days
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.LATEST_STATUS_CTE}, {shared.DEDUPLICATED_CHANGES_CTE}
SELECT customer_id, country, count(amount) AS total_orders, coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (status = 'DELIVERED') AS delivered_orders,
       count(*) FILTER (status = 'CANCELLED') AS cancelled_orders,
       min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
FROM winners LEFT JOIN reportable USING (customer_id) LEFT JOIN latest USING (order_id)
WHERE end_at IS NULL AND NOT deleted
GROUP BY customer_id, country
"""

TOP_CUSTOMERS_SQL = f"""
WITH {shared.ORDERS_CTE},
totals AS (
    SELECT country_code, country_name, customer_id, count(*) AS total_orders,
           sum(round(amount * 100)::BIGINT)::BIGINT AS total_cents
    FROM reportable JOIN ref_countries USING (country_code) GROUP BY ALL
)
SELECT country_code, country_name,
       row_number() OVER (PARTITION BY country_code ORDER BY total_cents DESC, customer_id)::INT AS place,
       customer_id, total_orders, total_cents
FROM totals QUALIFY place <= 10
"""

IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
               AS address
    FROM raw_customers_cdc WHERE customer_id IS NOT NULL
),
links AS (SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM uses a JOIN uses b USING (address)),
reach(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM uses
    UNION SELECT other, origin FROM reach JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY customer_id
"""

EXACT_ACTIVE_CUSTOMERS_SQL = f"""
WITH {shared.ORDERS_CTE},
days AS (
    SELECT order_date, count(*) AS total_orders, count(DISTINCT customer_id) AS customers_day FROM reportable GROUP BY 1
)
SELECT d.order_date, total_orders, customers_day, count(DISTINCT customer_id) AS customers_week
FROM days d JOIN reportable o ON o.order_date BETWEEN d.order_date - 6 AND d.order_date
GROUP BY ALL
"""

SORTED_DELAYS_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.STATUSES_CTE},
reached AS (
    SELECT order_id, status, min(status_timestamp) AS reached_at FROM silver_statuses
    WHERE status IN ('SHIPPED', 'DELIVERED', 'CANCELLED') GROUP BY ALL
)
SELECT country_code, status, list_sort(list((epoch_us(reached_at) - epoch_us(order_timestamp)) / 1e6)) AS seconds
FROM silver_orders JOIN reached USING (order_id)
WHERE reached_at >= order_timestamp
GROUP BY ALL
"""
