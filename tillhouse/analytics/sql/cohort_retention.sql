-- Buyers and revenue of each signup month in that month and every later one.
-- uses: valid_orders
WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
    FROM valid_customers
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since_signup, cohort_size,
    count(DISTINCT customer_id) AS buyers, sum(total_amount) AS revenue,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM members
JOIN valid_orders USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, months_since_signup, cohort_size
