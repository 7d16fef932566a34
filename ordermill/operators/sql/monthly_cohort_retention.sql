-- Customers with a Completed order per signup month and order month, for recent cohorts.
-- The cutoff compares dates, not month labels, so that it reaches the scan of the customers.
WITH active AS (
    SELECT DISTINCT customer_id, trunc(order_date, 'month') AS bought_in FROM shop_orders WHERE status = :completed
),
cells AS (
    SELECT trunc(signup_date, 'month') AS joined_in, bought_in, count(*) AS buyers
    FROM active JOIN customers USING (customer_id)
    WHERE signup_date >= :first_signup
    GROUP BY ALL
)
SELECT
    date_format(joined_in, 'yyyy-MM') AS cohort_month,
    date_format(bought_in, 'yyyy-MM') AS order_month,
    buyers AS customers
FROM cells
ORDER BY joined_in, bought_in
