-- Every run's snapshot rows with their value segment.
-- uses: customer_snapshots
SELECT
    *,
    CASE
        WHEN total_orders >= 5 AND total_spent >= 1000 THEN 'VIP'
        WHEN total_spent >= 500 THEN 'High Value'
        ELSE ['Prospect', 'One-Time Buyer', 'Active Regular'][least(total_orders, 2) + 1]
    END AS segment
FROM customer_snapshots
