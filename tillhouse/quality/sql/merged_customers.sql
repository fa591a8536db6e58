-- The validated customer table after the last run.
-- uses: run_dates, customers_by_run
SELECT * EXCLUDE (run_date)
FROM customers_by_run
WHERE run_date = (SELECT max(run_date) FROM run_dates)
