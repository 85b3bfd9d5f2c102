-- kind: materialized_view
-- quality: gold
-- comment: Count, total, mean and largest amount per day
-- tables: orders_gold_input
SELECT order_date, count(*) AS total_orders, sum(amount) AS total_amount,
       total_amount / total_orders AS avg_order_amount, max(amount) AS max_order_amount
FROM orders_gold_input
GROUP BY order_date
