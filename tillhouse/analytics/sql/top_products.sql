-- The five products of each category with the most units sold.
-- uses: sales_lines
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY units DESC, revenue DESC, product_id))::INTEGER AS category_rank,
    product_id, product_name, units, revenue, buyers
FROM (
    SELECT product_id, sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue,
        count(DISTINCT customer_id) AS buyers
    FROM sales_lines
    GROUP BY ALL
)
JOIN valid_products USING (product_id)
QUALIFY category_rank <= 5
