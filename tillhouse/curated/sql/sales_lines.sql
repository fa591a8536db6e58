-- Every valid item with its order's customer and date, its category and its amount at today's price.
-- uses: valid_order_items
SELECT order_item_id, order_id, customer_id, product_id, category, order_date AS date_id, order_date, quantity,
    (quantity::HUGEINT * price)::DECIMAL(38, 2) AS total_amount
FROM valid_order_items
JOIN valid_orders USING (order_id)
JOIN valid_products USING (product_id)
