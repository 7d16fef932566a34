-- Completed orders that have lines, by the region of their customer.
-- Orders are reduced to customers before the join, so no key is hot and no count is distinct.
WITH per_customer AS (
    SELECT customer_id, sum(order_revenue) AS spend, count(*) AS placed
    FROM totalled_orders
    WHERE status = :completed AND order_revenue IS NOT NULL
    GROUP BY customer_id
)
SELECT region, sum(spend) AS revenue, sum(placed) AS orders, count(*) AS customers
FROM per_customer JOIN customers USING (customer_id)
GROUP BY region
ORDER BY revenue DESC, region NULLS LAST
