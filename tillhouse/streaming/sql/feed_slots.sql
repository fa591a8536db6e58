-- The raw rows of each feed per five minutes of load time.
WITH stamps AS (
    SELECT 'customers' AS feed, _load_timestamp FROM raw_customers
    UNION ALL
    SELECT 'products' AS feed, _load_timestamp FROM raw_products
    UNION ALL
    SELECT 'orders' AS feed, _load_timestamp FROM raw_orders
    UNION ALL
    SELECT 'order_items' AS feed, _load_timestamp FROM raw_order_items
    UNION ALL
    SELECT 'user_activity' AS feed, _load_timestamp FROM raw_user_activity
)
SELECT time_bucket(INTERVAL 5 MINUTE, _load_timestamp) AS slot_start,
    count(*) FILTER (feed = 'customers') AS customer_rows,
    count(*) FILTER (feed = 'products') AS product_rows,
    count(*) FILTER (feed = 'orders') AS order_rows,
    count(*) FILTER (feed = 'order_items') AS order_item_rows,
    count(*) FILTER (feed = 'user_activity') AS activity_rows
FROM stamps
WHERE _load_timestamp IS NOT NULL
GROUP BY slot_start
