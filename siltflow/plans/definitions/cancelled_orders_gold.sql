-- kind: materialized_view
-- quality: gold
-- comment: The orders that stand cancelled
-- tables: full_order_info_gold
SELECT * FROM full_order_info_gold WHERE status = 'CANCELLED'
