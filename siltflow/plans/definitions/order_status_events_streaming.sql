-- kind: streaming_table
-- quality: silver
-- comment: Every status within a day of its order
-- streams: orders_silver, status_silver
-- join_key: order_id
-- event_times: order_timestamp, status_timestamp
-- within_hours: 24
-- lateness_hours: 48
-- waiting_columns: order_id, order_timestamp, status_timestamp, status, customer_id, country_code, amount

-- An order is filed under its own day and the next, a status under its own. With the day in the join key,
-- the events of one busy order are spread over many tasks; Spark splits a busy day further at run time.
WITH orders AS (
    SELECT *, unix_seconds(order_timestamp) DIV 86400 + days_ahead AS day
    FROM STREAM orders_silver LATERAL VIEW explode(array(0, 1)) AS days_ahead
), statuses AS (
    SELECT *, unix_seconds(status_timestamp) DIV 86400 AS day
    FROM STREAM status_silver
)
SELECT order_id, order_timestamp, status_timestamp, status, customer_id, country_code, amount
FROM orders JOIN statuses USING (order_id, day)
WHERE status_timestamp BETWEEN order_timestamp AND order_timestamp + make_interval(0, 0, 0, 0, 24)
