-- After each run, the figures of every current customer version.
-- uses: sales_by_run, booked_activity_by_run
SELECT
    customer_id,
    run_date AS snapshot_date,
    coalesce(order_count, 0) AS total_orders,
    coalesce(spent, 0)::DECIMAL(38, 2) AS total_spent,
    last_order_date,
    coalesce(((spent * 200)::HUGEINT + order_count) // (2 * order_count) * 0.01, 0)::DECIMAL(38, 2) AS avg_order_value,
    if(run_date - coalesce(last_active, last_order_date, signup_date) > 90, 'Yes', 'No') AS churn_flag
FROM (
    SELECT run_date, customer_id, effective_start_date AS customer_version_start, signup_date
    FROM run_dates
    JOIN customer_versions AS versions
        ON versions.effective_start_date <= run_date AND run_date < coalesce(versions.effective_end_date, 'infinity')
)
LEFT JOIN (
    SELECT run_date, customer_id, customer_version_start, count(DISTINCT order_id) AS order_count,
        sum(total_amount) AS spent, max(order_date) AS last_order_date
    FROM sales_by_run
    GROUP BY ALL
) USING (run_date, customer_id, customer_version_start)
LEFT JOIN (
    SELECT run_date, customer_id, customer_version_start, max(activity_time)::DATE AS last_active
    FROM booked_activity_by_run
    GROUP BY ALL
) USING (run_date, customer_id, customer_version_start)
