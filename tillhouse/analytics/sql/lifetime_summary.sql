-- Each customer's totals over all versions, and over the ended ones.
-- uses: merged_sales, merged_activity
WITH customers AS (
    SELECT customer_id, count(*)::INTEGER AS versions, max(effective_start_date) AS current_since
    FROM customer_versions
    GROUP BY ALL
)
SELECT customer_id, versions, lifetime_orders, lifetime_spent, lifetime_activities, stranded_spent, stranded_activities
FROM (
    SELECT customer_id, versions, count(DISTINCT order_id) AS lifetime_orders,
        coalesce(sum(total_amount), 0) AS lifetime_spent,
        coalesce(sum(total_amount) FILTER (customer_version_start < current_since), 0) AS stranded_spent
    FROM customers
    LEFT JOIN merged_sales USING (customer_id)
    GROUP BY ALL
)
JOIN (
    SELECT customer_id, count(activity_id) AS lifetime_activities,
        count(*) FILTER (customer_version_start < current_since) AS stranded_activities
    FROM customers
    LEFT JOIN merged_activity USING (customer_id)
    GROUP BY ALL
) USING (customer_id)
