-- The size and money total of every table after three undisturbed cycles.
-- uses: run_accounting, merged_order_items, merged_user_activity, merged_sales, merged_activity
-- uses: customer_snapshots
SELECT 'valid_customers' AS table_name, count(*) AS row_count, NULL::DECIMAL(38, 2) AS amount_sum FROM merged_customers
UNION ALL SELECT 'valid_products', count(*), sum(price) FROM merged_products
UNION ALL SELECT 'valid_orders', count(*), sum(total_amount) FROM merged_orders
UNION ALL SELECT 'valid_order_items', count(*), NULL FROM merged_order_items
UNION ALL SELECT 'valid_user_activity', count(*), NULL FROM merged_user_activity
UNION ALL SELECT 'dq_exception_log', sum(rows_rejected)::BIGINT, NULL FROM run_accounting
UNION ALL SELECT 'dim_customer', count(*), NULL FROM customer_versions
UNION ALL SELECT 'dim_product', count(*), sum(price) FROM product_versions
UNION ALL SELECT 'fact_sales', count(*), sum(total_amount) FROM merged_sales
UNION ALL SELECT 'fact_customer_activity', count(*), NULL FROM merged_activity
UNION ALL SELECT 'fact_customer_summary', count(*), sum(total_spent) FROM customer_snapshots
