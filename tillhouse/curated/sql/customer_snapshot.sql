-- Every valid customer's figures after a full load.
-- uses: sales_lines, valid_user_activity
SELECT
    customer_id,
    DATE '2025-06-30' AS snapshot_date,
    coalesce(order_count, 0) AS total_orders,
    coalesce(spent, 0)::DECIMAL(38, 2) AS total_spent,
    last_order_date,
    coalesce(((spent * 200)::HUGEINT + order_count) // (2 * order_count) * 0.01, 0)::DECIMAL(38, 2) AS avg_order_value,
    if(DATE '2025-06-30' - coalesce(last_active, last_order_date, signup_date) > 90, 'Yes', 'No') AS churn_flag
FROM valid_customers
LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(total_amount) AS spent,
        max(order_date) AS last_order_date
    FROM sales_lines
    GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, max(activity_time)::DATE AS last_active FROM valid_user_activity GROUP BY ALL
) USING (customer_id)
