-- Rejections by feed, load day and failed rule.
-- uses: checked_customers, checked_products, checked_orders, checked_order_items, checked_user_activity
WITH checked AS (
    SELECT 'customers' AS source_table, customer_id AS id, _load_timestamp, error_message FROM checked_customers
    UNION ALL
    SELECT 'products' AS source_table, product_id AS id, _load_timestamp, error_message FROM checked_products
    UNION ALL
    SELECT 'orders' AS source_table, order_id AS id, _load_timestamp, error_message FROM checked_orders
    UNION ALL
    SELECT 'order_items' AS source_table, order_item_id AS id, _load_timestamp, error_message FROM checked_order_items
    UNION ALL
    SELECT 'user_activity' AS source_table, activity_id AS id, _load_timestamp, error_message FROM checked_user_activity
),
dated AS (
    SELECT *, _load_timestamp::DATE AS load_date,
        count(*) OVER (PARTITION BY source_table, _load_timestamp::DATE) AS rows_read
    FROM checked
)
SELECT source_table, load_date, error_message, count(*) AS rejected_rows, count(DISTINCT id) AS rejected_keys,
    rows_read, count(*) / rows_read AS reject_share
FROM dated
WHERE error_message IS NOT NULL
GROUP BY source_table, load_date, error_message, rows_read
