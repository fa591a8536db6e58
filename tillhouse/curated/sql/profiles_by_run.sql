-- After each run, the profile of every current version from the facts appended to it by then.
-- uses: appended_orders, appended_activity
SELECT run_date, customer_id, name, city, coalesce(order_count, 0) AS total_orders, total_spend, last_order_date,
    coalesce(activity_count, 0) AS total_activities, (run_date - last_order_date)::INTEGER AS days_since_last_order
FROM (
    SELECT run_date, customer_id, effective_start_date AS customer_version_start, name, city
    FROM run_dates
    JOIN deferred_customer_versions AS versions
        ON versions.effective_start_date <= run_date AND run_date < coalesce(versions.effective_end_date, 'infinity')
)
LEFT JOIN (
    SELECT run_date, customer_id, customer_version_start, count(*) AS order_count, sum(total_amount) AS total_spend,
        max(order_date) AS last_order_date
    FROM run_dates
    JOIN appended_orders ON appended_on <= run_date
    GROUP BY ALL
) USING (run_date, customer_id, customer_version_start)
LEFT JOIN (
    SELECT run_date, customer_id, customer_version_start, count(*) AS activity_count
    FROM run_dates
    JOIN appended_activity ON appended_on <= run_date
    GROUP BY ALL
) USING (run_date, customer_id, customer_version_start)
