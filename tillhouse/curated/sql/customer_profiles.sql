-- Every valid customer's profile from all their data.
-- uses: valid_orders, valid_user_activity
SELECT customer_id, name, city, coalesce(order_count, 0) AS total_orders, total_spend, last_order_date,
    coalesce(activity_count, 0) AS total_activities,
    (DATE '2025-06-30' - last_order_date)::INTEGER AS days_since_last_order
FROM valid_customers
LEFT JOIN (
    SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_spend, max(order_date) AS last_order_date
    FROM valid_orders
    GROUP BY ALL
) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS activity_count FROM valid_user_activity GROUP BY ALL) USING (customer_id)
