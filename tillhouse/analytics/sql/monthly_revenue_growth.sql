-- Revenue per month and its growth over the nearest earlier month with a sale.
-- uses: calendar_sales
WITH months AS (
    SELECT date_trunc('month', order_date) AS month_start, sum(total_amount) AS revenue,
        lag(revenue) OVER (ORDER BY month_start) AS previous
    FROM calendar_sales
    GROUP BY month_start
)
SELECT year(month_start)::INTEGER AS year, strftime(month_start, '%b') AS month_name, revenue AS monthly_revenue,
    previous AS prev_month_revenue, (revenue - previous)::DOUBLE / previous::DOUBLE * 100 AS mom_growth_percentage
FROM months
ORDER BY month_start DESC
