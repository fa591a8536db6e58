-- Each buyer's spend, and that spend counted once per activity.
-- uses: customer_profiles
SELECT customer_id, total_spend, total_activities, total_spend * greatest(total_activities, 1) AS fanout_spend,
    total_spend * (greatest(total_activities, 1) - 1) AS overstated_by
FROM customer_profiles
WHERE total_orders > 0
