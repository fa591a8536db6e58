-- The exception log's entry for every bad product row.
-- uses: checked_products
SELECT
    'products' AS source_table,
    product_id AS business_key,
    'NULL/VALUE' AS error_type,
    error_message,
    '{' || concat_ws(
        ',',
        '"product_id":' || to_json(product_id),
        '"product_name":' || to_json(product_name),
        '"category":' || to_json(category),
        '"price":' || price,
        '"_load_timestamp":' || strftime(_load_timestamp, '"%Y-%m-%dT%H:%M:%S.%f"')
    ) || '}' AS rejected_record
FROM checked_products
WHERE error_message IS NOT NULL
