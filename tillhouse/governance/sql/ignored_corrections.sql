-- The values in which the tables after the dated runs differ from the latest good rows, in columns that never update.
-- uses: merged_order_items, merged_user_activity, valid_order_items, valid_user_activity
SELECT *
FROM (
    SELECT 'products' AS source_table, product_id AS business_key, 'product_name' AS column_name,
        kept.product_name AS stored_value, latest.product_name AS latest_value
    FROM merged_products AS kept JOIN valid_products AS latest USING (product_id)
    UNION ALL
    SELECT 'orders', order_id, unnest(['customer_id', 'order_date']),
        unnest([kept.customer_id, kept.order_date::VARCHAR]), unnest([latest.customer_id, latest.order_date::VARCHAR])
    FROM merged_orders AS kept JOIN valid_orders AS latest USING (order_id)
    UNION ALL
    SELECT 'order_items', order_item_id, unnest(['order_id', 'product_id']),
        unnest([kept.order_id, kept.product_id]), unnest([latest.order_id, latest.product_id])
    FROM merged_order_items AS kept JOIN valid_order_items AS latest USING (order_item_id)
    UNION ALL
    SELECT 'user_activity', activity_id, unnest(['customer_id', 'activity_time']),
        unnest([kept.customer_id, kept.activity_time::VARCHAR]),
        unnest([latest.customer_id, latest.activity_time::VARCHAR])
    FROM merged_user_activity AS kept JOIN valid_user_activity AS latest USING (activity_id)
)
WHERE stored_value <> latest_value
