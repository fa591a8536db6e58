-- The exception log's entry for every bad customer row.
-- uses: checked_customers
SELECT
    'customers' AS source_table,
    customer_id AS business_key,
    'NULL/VALUE' AS error_type,
    error_message,
    '{' || concat_ws(
        ',',
        '"customer_id":' || to_json(customer_id),
        '"name":' || to_json(name),
        '"city":' || to_json(city),
        '"signup_date":' || to_json(signup_date),
        '"_load_timestamp":' || strftime(_load_timestamp, '"%Y-%m-%dT%H:%M:%S.%f"')
    ) || '}' AS rejected_record
FROM checked_customers
WHERE error_message IS NOT NULL
