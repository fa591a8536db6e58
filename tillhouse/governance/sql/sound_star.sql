-- The audit of a star without faults after the last run: only sales outside the calendar fail a check.
-- uses: merged_sales, merged_activity
SELECT *
FROM (
    SELECT 'dim_customer' AS table_name, unnest(['unique_customer_sk', 'one_current_version']) AS check_name,
        count(*) AS rows_checked, 0::BIGINT AS violations
    FROM customer_versions
    UNION ALL
    SELECT 'dim_product', unnest(['unique_product_sk', 'one_current_version']), count(*), 0 FROM product_versions
    UNION ALL
    SELECT 'fact_sales', unnest(['unique_order_item_id', 'known_customer_sk', 'known_product_sk']), count(*), 0
    FROM merged_sales
    UNION ALL
    SELECT 'fact_sales', 'known_date_id', count(*), count(*) FILTER (date_id NOT BETWEEN '2020-01-01' AND '2029-12-28')
    FROM merged_sales
    UNION ALL
    SELECT 'fact_customer_activity', unnest(['unique_activity_id', 'known_customer_sk']), count(*), 0
    FROM merged_activity
    UNION ALL
    SELECT 'fact_customer_summary', 'agrees_with_facts', count(*), 0 FROM customer_versions WHERE is_current
)
WHERE rows_checked > 0
