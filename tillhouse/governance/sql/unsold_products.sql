-- Products without a sale in the last 30 days.
-- uses: sales_lines
SELECT 'PRODUCT_NO_SALES' AS rule_name, product_id AS business_key, 'No sales in last 30 days' AS anomaly_desc
FROM valid_products
ANTI JOIN (FROM sales_lines WHERE order_date >= DATE '2025-05-31') USING (product_id)
