-- The true counts that the category sketches estimate.
-- uses: sales_rollup
SELECT category, period, revenue, total_orders, buyers
FROM sales_rollup
WHERE category <> 'all' AND period NOT LIKE '%Q%'
