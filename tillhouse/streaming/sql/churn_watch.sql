-- Each customer's first and last activity over all good rows, superseded ones included.
-- uses: checked_user_activity
SELECT customer_id, min(activity_time) AS first_activity, max(activity_time) AS last_activity,
    count(DISTINCT activity_time::DATE) AS active_days,
    if(DATE '2025-06-30' - max(activity_time)::DATE > 90, 'Yes', 'No') AS churn_flag
FROM checked_user_activity
WHERE error_message IS NULL
GROUP BY customer_id
