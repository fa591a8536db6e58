-- The share of customers with activity in the last 30 days.
-- uses: valid_user_activity
SELECT engaged AS customers_with_activity_this_month, everyone AS total_active_customer_base,
    ((engaged * 20000 + everyone) // nullif(2 * everyone, 0) * 0.01)::DECIMAL(5, 2) AS user_engagement_rate_pct
FROM (
    SELECT count(DISTINCT customer_id) AS engaged, (SELECT count(*) FROM valid_customers) AS everyone
    FROM valid_user_activity
    WHERE activity_time >= TIMESTAMP '2025-05-31'
)
