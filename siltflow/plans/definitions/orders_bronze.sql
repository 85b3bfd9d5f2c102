-- kind: streaming_table
-- quality: bronze
-- comment: Every record of the orders feed, with the file it came in
-- feed: orders
-- declared: order_id bigint, order_timestamp string, customer_id bigint, country_code string, amount double, notifications string
SELECT *, current_timestamp() AS processing_time FROM STREAM landed
