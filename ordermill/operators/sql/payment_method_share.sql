-- Completed revenue by payment method. Despite its name, `orders` counts order lines.
SELECT payment_method, sum(n_line_items) AS orders, sum(order_revenue) AS revenue
FROM totalled_orders
WHERE status = :completed AND n_line_items > 0
GROUP BY payment_method
ORDER BY orders DESC, payment_method NULLS LAST
