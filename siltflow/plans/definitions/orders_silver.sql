-- kind: streaming_table
-- quality: silver
-- comment: Orders that have a customer, with their times read
-- streams: orders_bronze
-- warn valid_notifications: notifications IN ('Y', 'N')
-- drop valid_customer_id: customer_id IS NOT NULL
WITH timed AS (
    SELECT order_id, read_time(order_timestamp) AS order_timestamp, customer_id, country_code, amount,
           notifications, processing_time, source_file, batch_no
    FROM STREAM orders_bronze
)
SELECT *, date_from_unix_date(int(floor(unix_seconds(order_timestamp) / 86400))) AS order_date
FROM timed
