-- The hundred customers with the highest revenue.
-- uses: sales_lines
SELECT (row_number() OVER (ORDER BY revenue DESC, customer_id))::INTEGER AS revenue_rank, customer_id, city,
    total_orders, revenue, revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS revenue_share
FROM (SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(total_amount) AS revenue
    FROM sales_lines GROUP BY ALL)
JOIN valid_customers USING (customer_id)
QUALIFY revenue_rank <= 100
ORDER BY revenue_rank
