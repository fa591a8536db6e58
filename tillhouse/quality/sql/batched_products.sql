-- Every raw product row with the run that takes it and its first failed rule in that run.
-- uses: run_dates
SELECT
    run_date,
    raw.*,
    CASE
        WHEN product_id IS NULL THEN 'Missing product_id'
        WHEN coalesce(trim(product_name, ' '), '') = '' THEN 'Missing product_name'
        WHEN coalesce(trim(category, ' '), '') = '' THEN 'Missing category'
        WHEN coalesce(price, 0) <= 0 THEN 'Price is NULL or <= 0'
    END AS error_message
FROM raw_products AS raw
JOIN run_dates
    ON coalesce(_load_timestamp, '-infinity') >= loaded_from AND coalesce(_load_timestamp, '-infinity') < loaded_before
