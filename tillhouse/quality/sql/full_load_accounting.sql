-- What becomes of each feed's raw rows when they are one batch.
-- uses: valid_customers, valid_products, valid_orders, valid_order_items, valid_user_activity
WITH counts AS (
    SELECT 'customers' AS source_table, count(*) AS rows_read, count(error_message) AS rows_rejected,
        (SELECT count(*) FROM valid_customers) AS rows_valid
    FROM checked_customers
    UNION ALL
    SELECT 'products' AS source_table, count(*) AS rows_read, count(error_message) AS rows_rejected,
        (SELECT count(*) FROM valid_products) AS rows_valid
    FROM checked_products
    UNION ALL
    SELECT 'orders' AS source_table, count(*) AS rows_read, count(error_message) AS rows_rejected,
        (SELECT count(*) FROM valid_orders) AS rows_valid
    FROM checked_orders
    UNION ALL
    SELECT 'order_items' AS source_table, count(*) AS rows_read, count(error_message) AS rows_rejected,
        (SELECT count(*) FROM valid_order_items) AS rows_valid
    FROM checked_order_items
    UNION ALL
    SELECT 'user_activity' AS source_table, count(*) AS rows_read, count(error_message) AS rows_rejected,
        (SELECT count(*) FROM valid_user_activity) AS rows_valid
    FROM checked_user_activity
)
SELECT source_table, rows_read, rows_rejected, rows_read - rows_rejected - rows_valid AS rows_superseded, rows_valid
FROM counts
