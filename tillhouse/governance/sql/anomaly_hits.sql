-- The hits of all six rules.
-- uses: sales_spikes, high_spenders, inactive_customers, order_outliers, unsold_products
-- uses: barely_active_customers
SELECT * FROM sales_spikes
UNION ALL SELECT * FROM high_spenders
UNION ALL SELECT * FROM inactive_customers
UNION ALL SELECT * FROM order_outliers
UNION ALL SELECT * FROM unsold_products
UNION ALL SELECT * FROM barely_active_customers
