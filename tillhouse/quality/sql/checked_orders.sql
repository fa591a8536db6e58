-- Every raw order row with its first failed rule, all rows taken as one batch.
-- uses: valid_customers
SELECT
    raw.*,
    CASE
        WHEN order_id IS NULL THEN 'Missing order_id'
        WHEN order_date IS NULL THEN 'Missing order_date'
        WHEN coalesce(total_amount, 0) <= 0 THEN 'total_amount is NULL or <= 0'
        WHEN customers.customer_id IS NULL THEN 'customer_id is NULL or Invalid FK'
    END AS error_message
FROM raw_orders AS raw
LEFT JOIN (SELECT customer_id FROM valid_customers) AS customers ON customers.customer_id = raw.customer_id
