-- Completed sales of known products by category. An order counts once in every category that it touches.
WITH sales AS (SELECT order_id FROM shop_orders WHERE status = :completed)
SELECT
    category,
    sum(revenue) AS revenue,
    sum(revenue - cost) AS profit,
    sum(units_sold) AS units_sold,
    count(*) AS orders
FROM order_categories LEFT SEMI JOIN sales USING (order_id)
GROUP BY category
ORDER BY revenue DESC, category
