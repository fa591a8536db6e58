-- Revenue, distinct orders and mean order value per category.
-- uses: sales_lines
SELECT category, revenue AS total_revenue, order_count AS total_unique_orders,
    (((revenue * 200)::HUGEINT + order_count) // (2 * order_count) * 0.01)::DECIMAL(38, 2) AS category_aov
FROM (SELECT category, sum(total_amount) AS revenue, count(DISTINCT order_id) AS order_count
    FROM sales_lines GROUP BY ALL)
ORDER BY category_aov DESC
