"""DuckDB SQL queries that define the expected results of the maintenance jobs."""

from siltflow.jobs import shared_sql as shared

UPDATED_COUNTRIES_SQL = (
    f"WITH {shared.UPDATED_COUNTRIES_CTE} SELECT * FROM updated_countries"
)

STALE_CAPITALS_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.UPDATED_COUNTRIES_CTE},
last_in_batch AS (
    SELECT DISTINCT ON (country_code, batch_no) * FROM country_updates ORDER BY country_code, batch_no, update_id DESC
)
SELECT order_id, o.country_code, o.batch_no, if(u.update_id IS NULL, original.capital, u.capital) AS stale_capital,
       updated.capital
FROM silver_orders o
JOIN ref_countries original ON original.country_code = o.country_code
JOIN updated_countries updated ON updated.country_code = o.country_code
ASOF LEFT JOIN last_in_batch u ON u.country_code = o.country_code AND o.batch_no >= u.batch_no
WHERE stale_capital IS DISTINCT FROM updated.capital
"""

ERASED_ORDERS_SQL = f"""
WITH {shared.ORDERS_CTE}, {shared.DEDUPLICATED_CHANGES_CTE}
SELECT order_id, if(deleted, NULL, customer_id) AS customer_id, country_code, amount, coalesce(deleted, false) AS erased
FROM silver_orders LEFT JOIN (SELECT * FROM winners WHERE end_at IS NULL) USING (customer_id)
"""

NUMBERED_STATUSES_SQL = f"""
WITH {shared.STATUSES_CTE}
SELECT row_number() OVER (ORDER BY order_id, status_timestamp NULLS FIRST, status NULLS FIRST) AS row_no,
       order_id, status_timestamp, status
FROM silver_statuses
"""
