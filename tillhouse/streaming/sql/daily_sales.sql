-- Each day's valid orders, their total, and whether it is above twice the mean.
-- uses: valid_orders
SELECT *, daily_total * count(*) OVER () > 2 * sum(daily_total) OVER () AS is_spike
FROM (SELECT order_date, count(*) AS total_orders, sum(total_amount) AS daily_total FROM valid_orders GROUP BY ALL)
