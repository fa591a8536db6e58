-- The exception log's entry for every bad activity row.
-- uses: checked_user_activity
SELECT
    'user_activity' AS source_table,
    activity_id AS business_key,
    'NULL/REFERENCE/VALUE' AS error_type,
    error_message,
    '{' || concat_ws(
        ',',
        '"activity_id":' || to_json(activity_id),
        '"customer_id":' || to_json(customer_id),
        '"activity_type":' || to_json(activity_type),
        '"activity_time":' || strftime(activity_time, '"%Y-%m-%dT%H:%M:%S.%f"'),
        '"_load_timestamp":' || strftime(_load_timestamp, '"%Y-%m-%dT%H:%M:%S.%f"')
    ) || '}' AS rejected_record
FROM checked_user_activity
WHERE error_message IS NOT NULL
