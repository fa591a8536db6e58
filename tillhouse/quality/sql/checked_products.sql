-- Every raw product row with its first failed rule, all rows taken as one batch.
SELECT
    raw.*,
    CASE
        WHEN product_id IS NULL THEN 'Missing product_id'
        WHEN coalesce(trim(product_name, ' '), '') = '' THEN 'Missing product_name'
        WHEN coalesce(trim(category, ' '), '') = '' THEN 'Missing category'
        WHEN coalesce(price, 0) <= 0 THEN 'Price is NULL or <= 0'
    END AS error_message
FROM raw_products AS raw
