-- The validated item table after the last run.
-- uses: run_dates, order_items_by_run
SELECT * EXCLUDE (run_date)
FROM order_items_by_run
WHERE run_date = (SELECT max(run_date) FROM run_dates)
