-- Each activity as of the first run in which it is validated and its customer has a current version.
-- uses: user_activity_by_run, deferred_customer_versions
SELECT activity_id, customer_id, effective_start_date AS customer_version_start, activity_type, activity_time,
    activity_time::DATE AS activity_date, run_date AS appended_on
FROM user_activity_by_run
JOIN deferred_customer_versions AS booked USING (customer_id)
WHERE booked.effective_start_date <= run_date AND run_date < coalesce(booked.effective_end_date, 'infinity')
QUALIFY run_date = min(run_date) OVER (PARTITION BY activity_id)
