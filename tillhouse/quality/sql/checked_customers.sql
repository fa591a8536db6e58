-- Every raw customer row with its first failed rule, all rows taken as one batch.
SELECT
    raw.*,
    CASE
        WHEN customer_id IS NULL THEN 'Missing customer_id'
        WHEN coalesce(trim(name, ' '), '') = '' THEN 'Missing or empty full_name'
        WHEN coalesce(trim(city, ' '), '') = '' THEN 'Missing or empty city'
        WHEN signup_date IS NULL THEN 'Missing signup_date'
    END AS error_message
FROM raw_customers AS raw
