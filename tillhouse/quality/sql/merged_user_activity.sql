-- The validated activity table after the last run.
-- uses: run_dates, user_activity_by_run
SELECT * EXCLUDE (run_date)
FROM user_activity_by_run
WHERE run_date = (SELECT max(run_date) FROM run_dates)
