-- Orders above three times the mean order.
-- uses: valid_orders
SELECT 'ORDER_OUTLIER' AS rule_name, order_id::VARCHAR AS business_key, 'High order value: ' || amount AS anomaly_desc
FROM (SELECT order_id, sum(total_amount) AS amount FROM valid_orders GROUP BY ALL)
QUALIFY amount * count(*) OVER () > 3 * sum(amount) OVER ()
