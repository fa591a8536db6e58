-- Every customer judged on every day by what is dated up to it, and summed by segment.
-- uses: sales_lines, valid_user_activity
WITH days AS (
    SELECT customer_id, signup_date, day::DATE AS snapshot_date
    FROM valid_customers, generate_series(DATE '2023-07-01', DATE '2025-06-30', INTERVAL 1 DAY) AS days (day)
),
bought AS (
    SELECT customer_id, order_date, sum(count(DISTINCT order_id)) OVER so_far AS total_orders,
        sum(sum(total_amount)) OVER so_far AS total_spent
    FROM sales_lines
    GROUP BY customer_id, order_date
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date)
),
active AS (SELECT DISTINCT customer_id, activity_time::DATE AS active_on FROM valid_user_activity)
SELECT snapshot_date,
    CASE
        WHEN total_orders >= 5 AND total_spent >= 1000 THEN 'VIP'
        WHEN total_spent >= 500 THEN 'High Value'
        WHEN total_orders > 1 THEN 'Active Regular'
        WHEN total_orders = 1 THEN 'One-Time Buyer'
        ELSE 'Prospect'
    END AS customer_segment,
    count(*) AS total_customers,
    count(*) FILTER (snapshot_date - coalesce(active_on, order_date, signup_date) > 90) AS churned_customers,
    coalesce(sum(total_spent), 0)::DECIMAL(38, 2) AS total_segment_revenue
FROM days
ASOF LEFT JOIN bought ON bought.customer_id = days.customer_id AND snapshot_date >= order_date
ASOF LEFT JOIN active ON active.customer_id = days.customer_id AND snapshot_date >= active_on
WHERE least(signup_date, order_date, active_on) <= snapshot_date
GROUP BY ALL
