-- Every buyer's grade from 1 to 5 on recency, frequency and spend.
-- uses: valid_orders
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM (
    SELECT customer_id, max(order_date) AS last_order_date, count(*) AS total_orders, sum(total_amount) AS total_spend
    FROM valid_orders
    GROUP BY ALL
)
