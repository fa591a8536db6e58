-- The validated order table after the last run.
-- uses: run_dates, orders_by_run
SELECT * EXCLUDE (run_date)
FROM orders_by_run
WHERE run_date = (SELECT max(run_date) FROM run_dates)
