-- Value after discount for every order status. Despite its name, `orders` counts order lines.
SELECT status, sum(n_line_items) AS orders, sum(order_revenue) AS gross_value
FROM totalled_orders
WHERE n_line_items > 0
GROUP BY status
ORDER BY orders DESC, status
