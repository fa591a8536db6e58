-- What becomes of each feed's raw rows in each dated run.
-- uses: batched_customers, batched_products, batched_orders, batched_order_items, batched_user_activity
WITH batched AS (
    SELECT run_date, 'customers' AS source_table, customer_id AS id, error_message FROM batched_customers
    UNION ALL
    SELECT run_date, 'products' AS source_table, product_id AS id, error_message FROM batched_products
    UNION ALL
    SELECT run_date, 'orders' AS source_table, order_id AS id, error_message FROM batched_orders
    UNION ALL
    SELECT run_date, 'order_items' AS source_table, order_item_id AS id, error_message FROM batched_order_items
    UNION ALL
    SELECT run_date, 'user_activity' AS source_table, activity_id AS id, error_message FROM batched_user_activity
),
dated AS (
    SELECT *, min(run_date) FILTER (error_message IS NULL) OVER (PARTITION BY source_table, id) AS inserted_on
    FROM batched
),
counts AS (
    SELECT
        runs.run_date,
        runs.source_table,
        count(dated.run_date) AS rows_read,
        count(error_message) AS rows_rejected,
        count(DISTINCT id) FILTER (error_message IS NULL AND inserted_on = dated.run_date) AS keys_inserted,
        count(DISTINCT id) FILTER (error_message IS NULL AND inserted_on < dated.run_date) AS keys_matched
    FROM (
        SELECT run_date, unnest(['customers', 'products', 'orders', 'order_items', 'user_activity']) AS source_table
        FROM run_dates
    ) AS runs
    LEFT JOIN dated ON dated.run_date = runs.run_date AND dated.source_table = runs.source_table
    GROUP BY ALL
)
SELECT *, (sum(keys_inserted) OVER (PARTITION BY source_table ORDER BY run_date))::BIGINT AS table_rows
FROM counts
