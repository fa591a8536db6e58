-- The keys that are validated only if orphans wait. A waiting row is accepted with the last of its parents.
-- uses: merged_order_items, merged_user_activity
WITH retried_orders AS (
    SELECT order_id, min(greatest(run_date, customers.inserted_on)) AS recovered_on
    FROM batched_orders
    JOIN merged_customers AS customers USING (customer_id)
    WHERE error_message IS NULL OR error_message LIKE '%Invalid FK'
    GROUP BY order_id
),
retried_items AS (
    SELECT order_item_id, min(greatest(run_date, retried_orders.recovered_on, products.inserted_on)) AS recovered_on
    FROM batched_order_items
    JOIN retried_orders USING (order_id)
    JOIN merged_products AS products USING (product_id)
    WHERE error_message IS NULL OR error_message LIKE '%Invalid FK'
    GROUP BY order_item_id
),
retried_activity AS (
    SELECT activity_id, min(greatest(run_date, customers.inserted_on)) AS recovered_on
    FROM batched_user_activity
    JOIN merged_customers AS customers USING (customer_id)
    WHERE error_message IS NULL OR error_message LIKE '%Invalid FK'
    GROUP BY activity_id
)
SELECT 'orders' AS source_table, order_id AS business_key, recovered_on
FROM retried_orders ANTI JOIN merged_orders USING (order_id)
UNION ALL
SELECT 'order_items', order_item_id, recovered_on FROM retried_items ANTI JOIN merged_order_items USING (order_item_id)
UNION ALL
SELECT 'user_activity', activity_id, recovered_on FROM retried_activity
    ANTI JOIN merged_user_activity USING (activity_id)
