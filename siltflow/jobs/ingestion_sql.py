"""DuckDB SQL queries that define the expected results of the ingestion jobs."""

from siltflow.jobs import shared_sql as shared

LANDED_RECORD_COUNTS_SQL = """
SELECT 'orders' AS feed, batch_no, count(*) AS row_count, count(DISTINCT order_id) AS distinct_ids,
       6 * count(*) - count(order_id) - count(order_timestamp) - count(customer_id) - count(country_code)
           - count(amount) - count(notifications) AS absent_fields
FROM raw_orders GROUP BY batch_no
UNION ALL
SELECT 'status', batch_no, count(*), count(DISTINCT order_id),
       3 * count(*) - count(order_id) - count(status) - count(status_timestamp)
FROM raw_status GROUP BY batch_no
UNION ALL
SELECT 'customers_cdc', batch_no, count(*), count(DISTINCT customer_id),
       6 * count(*) - count(customer_id) - count(name) - count(country) - count(email) - count(operation)
           - count(sequence)
FROM raw_customers_cdc GROUP BY batch_no
"""

ORDER_RECORDS_SQL = f"WITH {shared.ORDER_RECORDS_CTE} SELECT * FROM order_records"

CHANGE_RECORDS_SQL = f"WITH {shared.CHANGE_RECORDS_CTE} SELECT * FROM change_records"

STATUS_RECORDS_SQL = f"""
WITH {shared.JSON_OBJECTS_CTE}
SELECT {shared.json_integer("order_id")} AS order_id, line_text ->> '$.status' AS status,
       line_text ->> '$.status_timestamp' AS status_timestamp, batch_no
FROM objects WHERE feed = 'status'
"""

ADDED_ORDER_FIELDS_SQL = f"""
WITH {shared.JSON_OBJECTS_CTE}
SELECT {shared.json_integer("order_id")} AS order_id, batch_no,
       if(json_type(line_text, '$.channel') = 'VARCHAR', line_text ->> '$.channel', NULL) AS channel,
       if(json_type(line_text, '$.discount') <> 'VARCHAR', {shared.json_number("discount")}, NULL) AS discount,
       if(json_type(line_text, '$.gift') = 'BOOLEAN', (line_text ->> '$.gift') = 'true', NULL) AS gift,
       if(json_type(line_text, '$.shipping.speed') = 'VARCHAR', line_text ->> '$.shipping.speed', NULL)
           AS shipping_speed,
       if(json_type(line_text, '$.tags') = 'ARRAY', json_array_length(line_text, '$.tags')::INT, NULL) AS tag_count
FROM objects WHERE feed = 'orders'
"""

FEED_FIELD_TYPES_SQL = f"""
WITH {shared.JSON_OBJECTS_CTE},
fields AS (
    SELECT feed, batch_no, entry.key AS field_name, CASE
        WHEN entry.type IN ('BIGINT', 'UBIGINT') AND try_cast(entry.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
        WHEN entry.type = 'OBJECT' THEN 'struct'
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type <> 'NULL' THEN lower(entry.type)
    END AS kind
    FROM objects, json_each(line_text) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY file_name, line_no, entry.key)
)
SELECT feed, field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS inferred_type,
       count(kind) AS value_count, min(batch_no) AS first_batch_no
FROM fields GROUP BY feed, field_name
"""

# Scalar fields of the landed feeds, as (feed, FROM clause, data type, space-separated field names).
_LANDED_FIELDS = [
    ("orders", "raw_orders", "bigint", "order_id customer_id"),
    ("orders", "raw_orders", "string", "order_timestamp country_code notifications"),
    ("orders", "raw_orders WHERE isfinite(amount)", "double", "amount"),
    ("status", "raw_status", "bigint", "order_id"),
    ("status", "raw_status", "string", "status status_timestamp"),
    ("customers_cdc", "raw_customers_cdc", "bigint", "customer_id sequence"),
    ("customers_cdc", "raw_customers_cdc", "string", "name country email operation"),
    ("run_log", "refresh_events", "bigint", "event_id run_id rows_written"),
    (
        "run_log",
        "refresh_events",
        "string",
        "logged_at severity event_type dataset message",
    ),
    ("run_log", "elements", "bigint", "expectations.passed expectations.failed"),
    ("run_log", "elements", "string", "expectations.expectation"),
]
_FIELD_COUNTS = " UNION ALL ".join(
    f"SELECT '{feed}', '{field}', '{data_type}', count({field}), count(DISTINCT {field}) FROM {from_clause}"
    for feed, from_clause, data_type, fields in _LANDED_FIELDS
    for field in fields.split()
)

STORED_FIELD_COUNTS_SQL = f"""
WITH elements AS (SELECT unnest(expectations) AS expectations FROM refresh_events),
fields(feed, field_name, data_type, value_count, distinct_count) AS ({_FIELD_COUNTS})
SELECT * FROM fields WHERE value_count > 0
"""


def _parse_failure_sql(field: str, parse_expr: str, feeds: str) -> str:
    return f"if(feed IN ({feeds}) AND (line_text ->> '$.{field}') IS NOT NULL AND {parse_expr} IS NULL, '{field}', NULL)"


REJECTED_LINES_SQL = rf"""
WITH {shared.JSON_OBJECTS_CTE},
faults AS (
    SELECT file_name, line_no, nullif(concat_ws(',',
        {_parse_failure_sql("amount", shared.json_number("amount"), "'orders'")},
        {_parse_failure_sql("customer_id", shared.json_integer("customer_id"), "'orders', 'customers_cdc'")},
        {_parse_failure_sql("order_id", shared.json_integer("order_id"), "'orders', 'status'")},
        {_parse_failure_sql("sequence", shared.json_integer("sequence"), "'customers_cdc'")}
    ), '') AS bad_fields
    FROM objects
)
SELECT file_name, line_no, feed, batch_no, if(is_object, 'bad_value', 'malformed') AS reason, bad_fields, line_text
FROM checked_lines LEFT JOIN faults USING (file_name, line_no)
WHERE NOT regexp_full_match(line_text, '[ \t]*') AND (NOT is_object OR bad_fields IS NOT NULL)
"""

ORDER_COLUMN_PROFILE_SQL = """
WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders) UNPIVOT (cell FOR col_name IN (COLUMNS(*)))
),
described AS (
    SELECT column_name AS col_name, row_number() OVER ()::INT AS ordinal,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
           (SELECT count(*) FROM raw_orders) AS row_count
    FROM (DESCRIBE raw_orders)
)
SELECT col_name, ordinal, data_type, row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM described LEFT JOIN cells USING (col_name)
GROUP BY col_name, ordinal, data_type, row_count
"""

RELANDED_FILES_SQL = """
WITH records AS (
    SELECT 'orders' AS feed, source_file, processing_time,
           json_array(order_id, order_timestamp, customer_id, country_code, amount, notifications)::VARCHAR AS record
    FROM raw_orders
    UNION ALL
    SELECT 'status', source_file, processing_time, json_array(order_id, status, status_timestamp)::VARCHAR
    FROM raw_status
    UNION ALL
    SELECT 'customers_cdc', source_file, processing_time,
           json_array(customer_id, name, country, email, operation, sequence)::VARCHAR
    FROM raw_customers_cdc
),
files AS (
    SELECT feed, source_file, min(processing_time) AS arrived, list(record ORDER BY record) AS content
    FROM records GROUP BY feed, source_file
)
SELECT feed, source_file,
       first_value(source_file) OVER (PARTITION BY feed, content ORDER BY arrived, source_file) AS original_file,
       len(content) AS row_count
FROM files
QUALIFY source_file <> original_file
"""
