-- The exception log's entry for every bad item row.
-- uses: checked_order_items
SELECT
    'order_items' AS source_table,
    order_item_id AS business_key,
    'NULL/REFERENCE/VALUE' AS error_type,
    error_message,
    '{' || concat_ws(
        ',',
        '"order_item_id":' || to_json(order_item_id),
        '"order_id":' || to_json(order_id),
        '"product_id":' || to_json(product_id),
        '"quantity":' || quantity,
        '"_load_timestamp":' || strftime(_load_timestamp, '"%Y-%m-%dT%H:%M:%S.%f"')
    ) || '}' AS rejected_record
FROM checked_order_items
WHERE error_message IS NOT NULL
