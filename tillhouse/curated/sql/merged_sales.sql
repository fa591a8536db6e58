-- The sales fact after the last run.
-- uses: run_dates, sales_by_run
SELECT * EXCLUDE (run_date)
FROM sales_by_run
WHERE run_date = (SELECT max(run_date) FROM run_dates)
