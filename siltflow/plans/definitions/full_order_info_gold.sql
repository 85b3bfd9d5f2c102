-- kind: materialized_view
-- quality: gold
-- comment: Where every order stands, with its country as the lookup has it now
-- tables: orders_silver, ref_countries, latest_status

-- No status has a null order id, so <=> finds the same rows as =. It gives the aggregated statuses a
-- shuffle of their own, without which Spark could not split a hot order id at run time.
SELECT orders.order_id, order_timestamp, order_date, customer_id, country_code, country_name, capital, amount,
       notifications, status, status_timestamp
FROM orders_silver AS orders
LEFT JOIN ref_countries USING (country_code)
LEFT JOIN latest_status AS latest ON orders.order_id <=> latest.order_id
