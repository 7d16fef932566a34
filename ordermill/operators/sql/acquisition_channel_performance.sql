-- Customers won by each channel, buyers or not, with their Completed orders. Revenue is null if none has lines.
-- Revenue per customer is cut after the third decimal and then rounded. A decimal division would round twice.
WITH per_customer AS (
    SELECT customer_id, sum(order_revenue) AS spend, count(*) AS placed
    FROM totalled_orders
    WHERE status = :completed
    GROUP BY customer_id
)
SELECT
    acquisition_channel,
    count(*) AS customers,
    coalesce(sum(placed), 0) AS orders,
    sum(spend) AS revenue,
    round((sum(spend) * 1000 DIV count(*)) * 0.001, 2) AS revenue_per_customer
FROM customers LEFT JOIN per_customer USING (customer_id)
GROUP BY acquisition_channel
ORDER BY revenue DESC NULLS LAST, acquisition_channel NULLS LAST
