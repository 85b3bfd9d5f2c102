"""Shared SQL fragments for the DuckDB reference queries that define expected job output.

They use plain windows and joins for readability and share no logic with the Spark code. The archived
tables must be registered as views with the same names. Timestamps are returned as timezone-naive UTC.
"""

_ISO_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_ISO_TIME_PATTERN = r"[T ]([01]\d|2[0-3]):\d{2}(:\d{2}(\.\d+)?)?"


def _time(column: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match(trim({column}), '{_ISO_DATE_PATTERN}({_ISO_TIME_PATTERN})?')
            THEN try_cast(trim({column}) AS TIMESTAMP)
        WHEN regexp_full_match(trim({column}), '{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(trim({column}) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END"""


def build_silver_orders_cte(bronze_table: str) -> str:
    """Build the ``silver_orders`` and ``reportable`` CTEs."""
    return f"""
silver_orders AS (
    SELECT *, order_timestamp::DATE AS order_date
    FROM (SELECT * REPLACE ({_time("order_timestamp")} AS order_timestamp) FROM {bronze_table})
    WHERE customer_id IS NOT NULL
),
reportable AS (SELECT * FROM silver_orders WHERE amount > 0 AND notifications IN ('Y', 'N'))"""


def build_deduplicated_changes_cte(
    cdc_table: str, cte_name: str = "winners", condition: str = "true"
) -> str:
    """Build a CTE with one change per customer and sequence, adding ``deleted`` and the next sequence as ``end_at``."""
    return f"""
{cte_name} AS (
    SELECT *, lead(sequence) OVER (PARTITION BY customer_id ORDER BY sequence) AS end_at
    FROM (
        SELECT DISTINCT ON (customer_id, sequence)
            customer_id, sequence, coalesce(operation = 'DELETE', false) AS deleted, name, country, email
        FROM {cdc_table}
        WHERE customer_id IS NOT NULL AND sequence IS NOT NULL AND {condition}
        ORDER BY customer_id, sequence, deleted DESC,
                 name DESC NULLS LAST, country DESC NULLS LAST, email DESC NULLS LAST
    )
)"""


def build_latest_status_cte(cte_name: str = "latest", condition: str = "true") -> str:
    """Build a CTE that selects the latest ``silver_statuses`` row for each order."""
    return f"""
{cte_name} AS (
    SELECT DISTINCT ON (order_id) * FROM silver_statuses WHERE {condition}
    ORDER BY order_id, status_timestamp DESC NULLS LAST, status DESC NULLS LAST, processing_time DESC, source_file DESC
)"""


def json_integer(field: str) -> str:
    """Build SQL that parses a quoted or unquoted JSON field from ``objects`` as a 64-bit integer."""
    field_expr = f"(line_text ->> '$.{field}')"
    return rf"CASE WHEN regexp_full_match({field_expr}, '[+-]?\d+') THEN try_cast({field_expr} AS BIGINT) END"


def json_number(field: str) -> str:
    """Build SQL that parses a quoted or unquoted JSON field from ``objects`` as a finite double."""
    field_expr = f"(line_text ->> '$.{field}')"
    return rf"""CASE WHEN regexp_full_match({field_expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({field_expr} AS DOUBLE)) THEN try_cast({field_expr} AS DOUBLE) END"""


ORDERS_CTE = build_silver_orders_cte("raw_orders")

STATUSES_CTE = f"""
silver_statuses AS (
    SELECT * REPLACE ({_time("status_timestamp")} AS status_timestamp) FROM raw_status WHERE order_id IS NOT NULL
)"""

LATEST_STATUS_CTE = f"{STATUSES_CTE}, {build_latest_status_cte()}"

DEDUPLICATED_CHANGES_CTE = build_deduplicated_changes_cte("raw_customers_cdc")

ORDER_INFO_CTE = f"""{ORDERS_CTE}, {LATEST_STATUS_CTE},
order_info AS (
    SELECT o.order_id, order_timestamp, order_date, customer_id, country_code, country_name, capital, amount,
           notifications, status, status_timestamp
    FROM silver_orders o LEFT JOIN ref_countries USING (country_code) LEFT JOIN latest USING (order_id)
)"""

ORDER_STATUS_PAIRS_CTE = """
pairs AS (
    SELECT order_id, order_timestamp, status_timestamp, status, customer_id, country_code, amount,
           epoch_us(status_timestamp) - epoch_us(order_timestamp) AS status_delay_us,
           o.batch_no AS order_batch, s.batch_no AS status_batch
    FROM silver_orders o JOIN silver_statuses s USING (order_id)
    WHERE status_timestamp BETWEEN order_timestamp AND order_timestamp + INTERVAL 24 HOURS
)"""

STATUS_TRANSITIONS_CTE = f"""{STATUSES_CTE},
moves AS (
    SELECT order_id, status AS from_status, lead(status) OVER steps AS to_status,
           (epoch_us(lead(status_timestamp) OVER steps) - epoch_us(status_timestamp)) / 1e6 AS seconds
    FROM (
        SELECT DISTINCT order_id, status_timestamp, status FROM silver_statuses
        WHERE status_timestamp IS NOT NULL AND status IS NOT NULL
    )
    WINDOW steps AS (PARTITION BY order_id ORDER BY status_timestamp, status)
)"""

UPDATED_COUNTRIES_CTE = """
updated_countries AS (
    SELECT DISTINCT ON (country_code)
        country_code, country_name, if(update_id IS NULL, c.capital, u.capital) AS capital,
        count(update_id) OVER (PARTITION BY country_code) AS updates_applied
    FROM ref_countries c LEFT JOIN country_updates u USING (country_code)
    ORDER BY country_code, batch_no DESC, update_id DESC
)"""

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so reject them outside string literals.
JSON_OBJECTS_CTE = r"""
checked_lines AS MATERIALIZED (
    SELECT *, json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) AS is_object
    FROM landed_lines
),
objects AS MATERIALIZED (
    SELECT * REPLACE (if(is_object, line_text, NULL) AS line_text) FROM checked_lines WHERE is_object
)"""

ORDER_RECORDS_CTE = f"""{JSON_OBJECTS_CTE},
order_records AS (
    SELECT {json_integer("order_id")} AS order_id, line_text ->> '$.order_timestamp' AS order_timestamp,
           {json_integer("customer_id")} AS customer_id, line_text ->> '$.country_code' AS country_code,
           {json_number("amount")} AS amount, line_text ->> '$.notifications' AS notifications, batch_no
    FROM objects WHERE feed = 'orders'
)"""

CHANGE_RECORDS_CTE = f"""{JSON_OBJECTS_CTE},
change_records AS (
    SELECT {json_integer("customer_id")} AS customer_id, line_text ->> '$.name' AS name,
           line_text ->> '$.country' AS country, line_text ->> '$.email' AS email,
           line_text ->> '$.operation' AS operation, {json_integer("sequence")} AS sequence, batch_no
    FROM objects WHERE feed = 'customers_cdc'
)"""

DAILY_METRICS_COLUMNS = """order_date, count(*) AS total_orders, sum(amount) AS total_amount,
       avg(amount) AS avg_order_amount, max(amount) AS max_order_amount"""

CUSTOMER_HISTORY_SELECT = "SELECT customer_id, name, country, email, sequence AS start_at, end_at FROM winners WHERE NOT deleted"

PROCESSING_TIME = "processing_time AT TIME ZONE 'UTC' AS processing_time"
