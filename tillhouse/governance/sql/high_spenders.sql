-- Customers above three times the mean spend of all buyers.
-- uses: valid_orders
SELECT 'HIGH_SPENDER' AS rule_name, customer_id::VARCHAR AS business_key,
    'Customer spent unusually high: ' || amount AS anomaly_desc
FROM (SELECT customer_id, sum(total_amount) AS amount FROM valid_orders GROUP BY ALL)
QUALIFY amount * count(*) OVER () > 3 * sum(amount) OVER ()
