-- kind: view
-- comment: The orders that count in reports
-- tables: orders_silver
SELECT order_id, order_date, order_timestamp, customer_id, country_code, amount, notifications
FROM orders_silver
WHERE amount > 0 AND notifications IN ('Y', 'N')
