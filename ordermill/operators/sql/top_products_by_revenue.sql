-- The best sellers by Completed revenue. Products are told apart by id, so equal names stay separate rows.
-- Lines are totalled before the catalogue is joined, which keeps names out of the large shuffle.
SELECT name AS product, category, revenue, units_sold, orders
FROM product_sales JOIN products USING (product_id)
ORDER BY revenue DESC, product_id
LIMIT :top_products
