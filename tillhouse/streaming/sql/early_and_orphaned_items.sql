-- The items loaded before their order, or without one.
SELECT order_item_id, order_id, item_loaded_at, order_loaded_at,
    if(order_loaded_at IS NULL, 'orphan', 'waited') AS status
FROM (SELECT order_item_id, order_id, min(_load_timestamp) AS item_loaded_at FROM raw_order_items GROUP BY ALL)
LEFT JOIN (SELECT order_id, min(_load_timestamp) AS order_loaded_at FROM raw_orders GROUP BY ALL) USING (order_id)
WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND coalesce(order_loaded_at, 'infinity') > item_loaded_at
