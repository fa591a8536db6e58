-- Size, revenue and mean lifetime value of each value segment.
-- uses: customer_snapshot
SELECT
    CASE
        WHEN total_orders >= 5 AND total_spent >= 1000 THEN 'VIP'
        WHEN total_spent >= 500 THEN 'High Value'
        ELSE ['Prospect', 'One-Time Buyer', 'Active Regular'][least(total_orders, 2) + 1]
    END AS customer_segment,
    count(*) AS total_customers_in_bucket,
    sum(total_spent) AS total_segment_revenue,
    (((sum(total_spent) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(38, 2) AS avg_cltv_per_customer
FROM customer_snapshot
GROUP BY customer_segment
ORDER BY total_segment_revenue DESC
