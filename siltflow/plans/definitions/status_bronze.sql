-- kind: streaming_table
-- quality: bronze
-- comment: Every record of the status feed, with the file it came in
-- feed: status
-- declared: order_id bigint, status string, status_timestamp string
SELECT *, current_timestamp() AS processing_time FROM STREAM landed
