-- Every raw item row with its first failed rule, all rows taken as one batch.
-- uses: valid_orders, valid_products
SELECT
    raw.*,
    CASE
        WHEN order_item_id IS NULL THEN 'Missing order_item_id'
        WHEN coalesce(quantity, 0) <= 0 THEN 'quantity is NULL or <= 0'
        WHEN orders.order_id IS NULL THEN 'order_id is NULL or Invalid FK'
        WHEN products.product_id IS NULL THEN 'product_id is NULL or Invalid FK'
    END AS error_message
FROM raw_order_items AS raw
LEFT JOIN (SELECT order_id FROM valid_orders) AS orders ON orders.order_id = raw.order_id
LEFT JOIN (SELECT product_id FROM valid_products) AS products ON products.product_id = raw.product_id
