-- kind: streaming_table
-- quality: silver
-- comment: Orders with their country as the lookup had it when they arrived
-- streams: orders_silver
-- tables: ref_countries
SELECT order_id, order_timestamp, order_date, customer_id, country_code, country_name, capital, amount,
       notifications, processing_time, source_file, batch_no
FROM STREAM orders_silver LEFT JOIN ref_countries USING (country_code)
