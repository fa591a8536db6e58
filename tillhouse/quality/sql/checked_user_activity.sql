-- Every raw activity row with its first failed rule, all rows taken as one batch.
-- uses: valid_customers
SELECT
    raw.*,
    CASE
        WHEN activity_id IS NULL THEN 'Missing activity_id'
        WHEN coalesce(trim(activity_type, ' '), '') = '' THEN 'Missing activity_type'
        WHEN activity_time IS NULL THEN 'Missing activity_time'
        WHEN customers.customer_id IS NULL THEN 'customer_id is NULL or Invalid FK'
    END AS error_message
FROM raw_user_activity AS raw
LEFT JOIN (SELECT customer_id FROM valid_customers) AS customers ON customers.customer_id = raw.customer_id
