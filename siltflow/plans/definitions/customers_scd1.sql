-- kind: streaming_table
-- quality: silver
-- comment: Each customer as they are now
-- streams: customers_cdc_bronze
-- scd_type: 1
-- keys: customer_id
-- sequence_by: sequence
-- delete_when: operation = 'DELETE'
-- except_columns: operation, sequence, source_file
SELECT customer_id, name, country, email, operation, sequence, source_file FROM STREAM customers_cdc_bronze
