-- For each category that has sold by the cutoff, its revenue on each day of the four weeks after it.
-- uses: sales_lines
SELECT category, date_id, coalesce(sum(total_amount), 0) AS actual_revenue
FROM (
    SELECT category, DATE '2025-06-02' + unnest(range(1, 29))::INTEGER AS date_id
    FROM (SELECT DISTINCT category FROM sales_lines WHERE order_date <= '2025-06-02')
)
LEFT JOIN sales_lines USING (category, date_id)
GROUP BY ALL
