-- The headline KPI figures and anomaly counts when the raw tables are loaded from the landed files.
-- uses: loaded_customers as raw_customers, loaded_products as raw_products, loaded_orders as raw_orders
-- uses: loaded_order_items as raw_order_items, loaded_user_activity as raw_user_activity
-- uses: calendar_sales, churn_rate, engagement_rate, customer_segments, category_revenue, anomaly_hits
SELECT 'monthly_revenue' AS measure, strftime(order_date, '%Y-%m') AS label, sum(total_amount) AS value
FROM calendar_sales
GROUP BY label
UNION ALL SELECT 'churn_rate_pct', 'all', churn_rate_pct FROM churn_rate
UNION ALL SELECT 'user_engagement_rate_pct', 'all', user_engagement_rate_pct FROM engagement_rate
UNION ALL SELECT 'total_segment_revenue', customer_segment, total_segment_revenue FROM customer_segments
UNION ALL SELECT 'category_aov', category, category_aov FROM category_revenue
UNION ALL SELECT 'anomaly_hits', rule_name, count(*) FROM anomaly_hits GROUP BY rule_name
