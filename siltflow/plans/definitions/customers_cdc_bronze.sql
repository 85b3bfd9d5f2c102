-- kind: streaming_table
-- quality: bronze
-- comment: Every record of the customers_cdc feed, with the file it came in
-- feed: customers_cdc
-- declared: customer_id bigint, name string, country string, email string, operation string, sequence bigint
SELECT *, current_timestamp() AS processing_time FROM STREAM landed
