-- Revenue, units, orders and buyers for every period and category, with subtotals.
-- uses: calendar_sales
WITH dated AS (
    SELECT *,
        unnest([
            strftime(order_date, '%Y-%m'), year(order_date) || '-Q' || quarter(order_date),
            strftime(order_date, '%Y'), 'all'
        ]) AS period
    FROM calendar_sales
)
SELECT period, coalesce(category, 'all') AS category, sum(total_amount) AS revenue, sum(quantity)::BIGINT AS units,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS buyers
FROM dated
GROUP BY GROUPING SETS ((period, dated.category), (period))
