-- What each buyer spent up to the cutoff, and in the quarter after it.
-- uses: valid_orders
SELECT
    customer_id,
    sum(total_amount) FILTER (order_date <= '2025-03-31') AS past_spend,
    coalesce(sum(total_amount) FILTER (order_date BETWEEN '2025-04-01' AND '2025-06-30'), 0) AS actual_spend
FROM valid_orders
GROUP BY customer_id
HAVING past_spend IS NOT NULL
