-- Every raw item row with the run that takes it and its first failed rule in that run.
-- uses: run_dates, merged_orders, merged_products
SELECT
    run_date,
    raw.*,
    CASE
        WHEN order_item_id IS NULL THEN 'Missing order_item_id'
        WHEN coalesce(quantity, 0) <= 0 THEN 'quantity is NULL or <= 0'
        WHEN orders.order_id IS NULL THEN 'order_id is NULL or Invalid FK'
        WHEN products.product_id IS NULL THEN 'product_id is NULL or Invalid FK'
    END AS error_message
FROM raw_order_items AS raw
JOIN run_dates
    ON coalesce(_load_timestamp, '-infinity') >= loaded_from AND coalesce(_load_timestamp, '-infinity') < loaded_before
LEFT JOIN (SELECT order_id, inserted_on FROM merged_orders) AS orders
    ON orders.order_id = raw.order_id AND orders.inserted_on <= run_date
LEFT JOIN (SELECT product_id, inserted_on FROM merged_products) AS products
    ON products.product_id = raw.product_id AND products.inserted_on <= run_date
