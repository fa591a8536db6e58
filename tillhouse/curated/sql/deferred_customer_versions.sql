-- The customer history with one action per run. In three runs a customer has a first version, and a second only
-- if the first ended before the last run.
-- uses: run_dates, customer_versions
WITH firsts AS (
    SELECT *
    FROM customer_versions
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_start_date) = 1
)
SELECT * FROM firsts
UNION ALL
SELECT customer_id, later.name, later.city, later.signup_date, run_date, NULL, true
FROM firsts
JOIN customers_by_run AS later USING (customer_id)
WHERE run_date > effective_end_date
