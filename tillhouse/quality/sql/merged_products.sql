-- The validated product table after the last run.
-- uses: run_dates, products_by_run
SELECT * EXCLUDE (run_date)
FROM products_by_run
WHERE run_date = (SELECT max(run_date) FROM run_dates)
