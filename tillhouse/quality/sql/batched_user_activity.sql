-- Every raw activity row with the run that takes it and its first failed rule in that run.
-- uses: run_dates, merged_customers
SELECT
    run_date,
    raw.*,
    CASE
        WHEN activity_id IS NULL THEN 'Missing activity_id'
        WHEN coalesce(trim(activity_type, ' '), '') = '' THEN 'Missing activity_type'
        WHEN activity_time IS NULL THEN 'Missing activity_time'
        WHEN customers.customer_id IS NULL THEN 'customer_id is NULL or Invalid FK'
    END AS error_message
FROM raw_user_activity AS raw
JOIN run_dates
    ON coalesce(_load_timestamp, '-infinity') >= loaded_from AND coalesce(_load_timestamp, '-infinity') < loaded_before
LEFT JOIN (SELECT customer_id, inserted_on FROM merged_customers) AS customers
    ON customers.customer_id = raw.customer_id AND customers.inserted_on <= run_date
