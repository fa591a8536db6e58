-- The gap-free daily series with trailing week, year to date and the day 52 weeks before.
-- uses: calendar_sales
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date_id
        FROM calendar_sales
),
series AS (
    SELECT date_id, count(DISTINCT order_id) AS total_orders, coalesce(sum(total_amount), 0) AS revenue
    FROM days
    LEFT JOIN calendar_sales USING (date_id)
    GROUP BY date_id
)
SELECT *,
    (SELECT sum(revenue) FROM series WHERE date_id BETWEEN today.date_id - 6 AND today.date_id) AS revenue_7d,
    (SELECT sum(revenue) FROM series WHERE date_id BETWEEN date_trunc('year', today.date_id) AND today.date_id)
        AS revenue_ytd,
    (SELECT revenue FROM series WHERE date_id = today.date_id - 364) AS revenue_year_before
FROM series AS today
