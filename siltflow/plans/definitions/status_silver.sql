-- kind: streaming_table
-- quality: silver
-- comment: Status events that name an order, with their times read
-- streams: status_bronze
-- drop valid_order_id: order_id IS NOT NULL
-- warn known_status: status IN ('CREATED', 'SHIPPED', 'DELIVERED', 'CANCELLED')
SELECT order_id, status, read_time(status_timestamp) AS status_timestamp, processing_time, source_file, batch_no
FROM STREAM status_bronze
