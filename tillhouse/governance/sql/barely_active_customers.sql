-- Customers with exactly one activity.
-- uses: valid_user_activity
SELECT 'LOW_ACTIVITY' AS rule_name, customer_id AS business_key, 'Very low activity count' AS anomaly_desc
FROM valid_user_activity
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
