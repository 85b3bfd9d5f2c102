-- kind: streaming_table
-- quality: silver
-- comment: Every version of each customer
-- streams: customers_cdc_bronze
-- scd_type: 2
-- keys: customer_id
-- sequence_by: sequence
-- delete_when: operation = 'DELETE'
-- except_columns: operation, sequence, source_file
SELECT customer_id, name, country, email, operation, sequence, source_file FROM STREAM customers_cdc_bronze
