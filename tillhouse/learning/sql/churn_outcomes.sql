-- The customers who are not churned on the cutoff, and whether they stay silent in the quarter after it.
-- uses: typed_activity
SELECT
    customer_id,
    (DATE '2025-03-31' - max(activity_date) FILTER (activity_date <= '2025-03-31'))::INTEGER AS days_inactive,
    NOT bool_or(activity_date BETWEEN '2025-04-01' AND '2025-06-30') AS churned
FROM typed_activity
GROUP BY customer_id
HAVING days_inactive <= 90
