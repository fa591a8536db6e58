-- The customer history: a version begins in every run that finds other tracked values than the run before.
-- uses: customers_by_run
WITH beginnings AS (
    SELECT customer_id, name, city, signup_date, run_date AS effective_start_date
    FROM customers_by_run
    QUALIFY (name, city) IS DISTINCT FROM
        lag((name, city)) OVER (PARTITION BY customer_id ORDER BY run_date)
)
SELECT *, lead(effective_start_date) OVER later AS effective_end_date,
    lead(effective_start_date) OVER later IS NULL AS is_current
FROM beginnings
WINDOW later AS (PARTITION BY customer_id ORDER BY effective_start_date)
