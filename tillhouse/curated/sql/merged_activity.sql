-- The activity fact after the last run.
-- uses: run_dates, booked_activity_by_run
SELECT * EXCLUDE (run_date)
FROM booked_activity_by_run
WHERE run_date = (SELECT max(run_date) FROM run_dates)
