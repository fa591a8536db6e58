-- Customers without an order in the last 30 days.
-- uses: valid_orders
SELECT 'INACTIVE_CUSTOMER' AS rule_name, customer_id AS business_key, 'No activity in last 30 days' AS anomaly_desc
FROM valid_customers
ANTI JOIN (FROM valid_orders WHERE order_date >= DATE '2025-05-31') USING (customer_id)
