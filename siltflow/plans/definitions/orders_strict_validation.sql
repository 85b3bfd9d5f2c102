-- kind: streaming_table
-- comment: Bronze orders; a fail rule here makes the table refuse any update that breaks it
-- streams: orders_bronze
SELECT * FROM STREAM orders_bronze
