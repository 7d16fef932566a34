-- Size of each RFM segment, and its mean spend, orders and recency to two places, halves away from zero.
-- Means are cut after the third decimal and then rounded. A decimal division would round twice.
SELECT
    segment,
    count(*) AS customers,
    round((sum(monetary) * 1000 DIV count(*)) * 0.001, 2) AS avg_spend,
    round((sum(frequency) * 1000 DIV count(*)) * 0.001, 2) AS avg_orders,
    round((sum(recency_days) * 1000 DIV count(*)) * 0.001, 2) AS avg_recency_days
FROM customer_metrics
GROUP BY segment
ORDER BY avg_spend DESC, segment
