-- The sales fact after each run: booked to the versions current when the item was inserted, at that run's price.
-- uses: order_items_by_run, customer_versions, product_versions
SELECT run_date, order_item_id, order_id,
    orders.customer_id, buyer.effective_start_date AS customer_version_start,
    items.product_id, sold.effective_start_date AS product_version_start,
    order_date AS date_id, order_date, quantity, (quantity::HUGEINT * products.price)::DECIMAL(38, 2) AS total_amount
FROM order_items_by_run AS items
LEFT JOIN orders_by_run AS orders USING (run_date, order_id)
LEFT JOIN products_by_run AS products USING (run_date, product_id)
LEFT JOIN customer_versions AS buyer ON buyer.customer_id = orders.customer_id
    AND buyer.effective_start_date <= items.inserted_on
    AND items.inserted_on < coalesce(buyer.effective_end_date, 'infinity')
LEFT JOIN product_versions AS sold ON sold.product_id = items.product_id
    AND sold.effective_start_date <= items.inserted_on
    AND items.inserted_on < coalesce(sold.effective_end_date, 'infinity')
