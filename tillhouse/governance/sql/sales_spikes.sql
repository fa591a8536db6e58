-- Days above twice the mean daily total.
-- uses: valid_orders
SELECT 'SALES_SPIKE' AS rule_name, order_date::VARCHAR AS business_key, 'High daily sales: ' || amount AS anomaly_desc
FROM (SELECT order_date, sum(total_amount) AS amount FROM valid_orders GROUP BY ALL)
QUALIFY amount * count(*) OVER () > 2 * sum(amount) OVER ()
