-- Each category's monthly revenue, share, rank and growth.
-- uses: calendar_sales
SELECT category, month_start, revenue,
    revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY month_start))::DOUBLE AS revenue_share,
    (rank() OVER (PARTITION BY month_start ORDER BY revenue DESC))::INTEGER AS revenue_rank,
    (revenue - lag(revenue) OVER own)::DOUBLE / (lag(revenue) OVER own)::DOUBLE * 100 AS growth_pct
FROM (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start, sum(total_amount) AS revenue
    FROM calendar_sales
    GROUP BY ALL
)
WINDOW own AS (PARTITION BY category ORDER BY month_start)
