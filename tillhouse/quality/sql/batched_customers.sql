-- Every raw customer row with the run that takes it and its first failed rule in that run.
-- uses: run_dates
SELECT
    run_date,
    raw.*,
    CASE
        WHEN customer_id IS NULL THEN 'Missing customer_id'
        WHEN coalesce(trim(name, ' '), '') = '' THEN 'Missing or empty full_name'
        WHEN coalesce(trim(city, ' '), '') = '' THEN 'Missing or empty city'
        WHEN signup_date IS NULL THEN 'Missing signup_date'
    END AS error_message
FROM raw_customers AS raw
JOIN run_dates
    ON coalesce(_load_timestamp, '-infinity') >= loaded_from AND coalesce(_load_timestamp, '-infinity') < loaded_before
