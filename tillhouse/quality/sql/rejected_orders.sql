-- The exception log's entry for every bad order row.
-- uses: checked_orders
SELECT
    'orders' AS source_table,
    order_id AS business_key,
    'NULL/REFERENCE/VALUE' AS error_type,
    error_message,
    '{' || concat_ws(
        ',',
        '"order_id":' || to_json(order_id),
        '"customer_id":' || to_json(customer_id),
        '"order_date":' || to_json(order_date),
        '"total_amount":' || total_amount,
        '"_load_timestamp":' || strftime(_load_timestamp, '"%Y-%m-%dT%H:%M:%S.%f"')
    ) || '}' AS rejected_record
FROM checked_orders
WHERE error_message IS NOT NULL
