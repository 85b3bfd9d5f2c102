"""DuckDB SQL queries that define the expected results of the CDC jobs."""

from siltflow.jobs import shared_sql as shared

_EARLIER_CHANGES_CTE = shared.build_deduplicated_changes_cte(
    "raw_customers_cdc", "earlier", "batch_no <= 6"
)

CURRENT_CUSTOMERS_SQL = f"""
WITH {shared.DEDUPLICATED_CHANGES_CTE}
SELECT customer_id, name, country, email FROM winners WHERE end_at IS NULL AND NOT deleted
"""

CUSTOMER_HISTORY_SQL = (
    f"WITH {shared.DEDUPLICATED_CHANGES_CTE} {shared.CUSTOMER_HISTORY_SELECT}"
)

FILLED_CUSTOMERS_SQL = f"""
WITH {shared.DEDUPLICATED_CHANGES_CTE}
SELECT customer_id,
       arg_max(name, sequence) FILTER (name IS NOT NULL) AS name,
       arg_max(country, sequence) FILTER (country IS NOT NULL) AS country,
       arg_max(email, sequence) FILTER (email IS NOT NULL) AS email
FROM winners w
WHERE NOT EXISTS (
    SELECT 1 FROM winners d WHERE d.customer_id = w.customer_id AND d.deleted AND d.sequence >= w.sequence
)
GROUP BY customer_id
"""

NET_CUSTOMER_CHANGES_SQL = f"""
WITH {shared.DEDUPLICATED_CHANGES_CTE}, {_EARLIER_CHANGES_CTE}
SELECT customer_id,
       CASE WHEN o.sequence IS NULL THEN 'insert' WHEN n.sequence IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       o.name AS old_name, o.country AS old_country, o.email AS old_email,
       n.name AS new_name, n.country AS new_country, n.email AS new_email
FROM (SELECT * FROM earlier WHERE end_at IS NULL AND NOT deleted) o
FULL JOIN (SELECT * FROM winners WHERE end_at IS NULL AND NOT deleted) n USING (customer_id)
WHERE (o.deleted, o.name, o.country, o.email) IS DISTINCT FROM (n.deleted, n.name, n.country, n.email)
"""

REVISED_VERSIONS_SQL = f"""
WITH {shared.DEDUPLICATED_CHANGES_CTE}, {_EARLIER_CHANGES_CTE}
SELECT customer_id, sequence AS start_at,
       CASE WHEN o.deleted IS NULL THEN 'added' WHEN n.deleted IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.end_at AS old_end_at, n.end_at AS new_end_at
FROM (SELECT * FROM earlier WHERE NOT deleted) o
FULL JOIN (SELECT * FROM winners WHERE NOT deleted) n USING (customer_id, sequence)
WHERE (o.deleted, o.end_at, o.name, o.country, o.email)
      IS DISTINCT FROM (n.deleted, n.end_at, n.name, n.country, n.email)
"""

COUNTRY_HISTORY_SQL = f"""
WITH {shared.DEDUPLICATED_CHANGES_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sequence)
            - row_number() OVER (PARTITION BY customer_id, deleted, country ORDER BY sequence) AS island
    FROM winners
),
runs AS (
    SELECT customer_id, country, min(sequence) AS start_at, last(end_at ORDER BY sequence) AS end_at,
           count(*) AS versions
    FROM islands WHERE NOT deleted GROUP BY customer_id, country, island
)
SELECT customer_id, country, lag(country) OVER (PARTITION BY customer_id ORDER BY start_at) AS previous_country,
       start_at, end_at, versions
FROM runs
"""

LATEST_MILESTONES_SQL = f"""
WITH {shared.STATUSES_CTE}
SELECT DISTINCT ON (order_id, status) order_id, status, status_timestamp, source_file
FROM silver_statuses WHERE status IS NOT NULL AND status_timestamp IS NOT NULL
ORDER BY order_id, status, status_timestamp DESC, source_file DESC
"""

STATUS_HISTORY_SQL = f"""
WITH {shared.STATUSES_CTE}
SELECT order_id, max(status) AS status, status_timestamp AS valid_from,
       lead(status_timestamp) OVER (PARTITION BY order_id ORDER BY status_timestamp) AS valid_to
FROM silver_statuses WHERE status_timestamp IS NOT NULL
GROUP BY order_id, status_timestamp
"""
