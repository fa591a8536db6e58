-- Every raw row as accepted, held for a parent that never came, or rejected.
-- uses: checked_order_items, checked_user_activity
WITH judged AS (
    SELECT 'customers' AS source_table, customer_id AS business_key, error_message, NULL AS missing_id
    FROM checked_customers
    UNION ALL SELECT 'products', product_id, error_message, NULL FROM checked_products
    UNION ALL SELECT 'orders', order_id, error_message, if(error_message LIKE '%FK', customer_id, NULL)
    FROM checked_orders
    UNION ALL SELECT 'user_activity', activity_id, error_message, if(error_message LIKE '%FK', customer_id, NULL)
    FROM checked_user_activity
    UNION ALL SELECT 'order_items', order_item_id, error_message,
        CASE
            WHEN error_message LIKE 'order_id%FK' AND product_id IS NOT NULL THEN order_id
            WHEN error_message LIKE 'product_id%FK' THEN product_id
        END
    FROM checked_order_items
)
SELECT source_table,
    CASE WHEN error_message IS NULL THEN 'accepted' WHEN missing_id IS NULL THEN 'rejected' ELSE 'held' END AS outcome,
    if(missing_id IS NULL, NULL, split_part(error_message, ' ', 1)) AS missing_column, missing_id,
    count(*) AS row_count, count(DISTINCT business_key) AS key_count
FROM judged
GROUP BY ALL
