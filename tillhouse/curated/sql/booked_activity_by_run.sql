-- The activity fact after each run, booked to the version current when the activity was inserted.
-- uses: user_activity_by_run, customer_versions
SELECT run_date, activity_id, customer_id, effective_start_date AS customer_version_start, activity_type, activity_time
FROM user_activity_by_run
JOIN customer_versions AS booked USING (customer_id)
WHERE booked.effective_start_date <= inserted_on AND inserted_on < coalesce(booked.effective_end_date, 'infinity')
