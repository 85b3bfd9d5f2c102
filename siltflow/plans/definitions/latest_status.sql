-- kind: view
-- comment: The most recent event of each order
-- tables: status_silver
WITH greatest AS (
    SELECT order_id, max(struct(status_timestamp, status, processing_time, source_file)) AS event
    FROM status_silver
    GROUP BY order_id
)
SELECT order_id, event.status, event.status_timestamp, event.processing_time, event.source_file
FROM greatest
