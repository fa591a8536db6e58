-- Orders and revenue per quarter and day of the week.
-- uses: calendar_sales
SELECT *, (((revenue * 200)::HUGEINT + trading_days) // (2 * trading_days) * 0.01)::DECIMAL(38, 2) AS revenue_per_day
FROM (
    SELECT year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter,
        strftime(order_date, '%a') AS day_name, isodow(order_date) >= 6 AS is_weekend,
        count(DISTINCT order_date) AS trading_days, count(DISTINCT order_id) AS total_orders,
        sum(total_amount) AS revenue
    FROM calendar_sales
    GROUP BY ALL
)
