-- The validated customer table as it stands after each run.
-- uses: run_dates, batched_customers
WITH winners AS (
    SELECT *
    FROM batched_customers
    WHERE error_message IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, customer_id
        ORDER BY _load_timestamp DESC NULLS LAST, name DESC, city DESC, signup_date DESC
    ) = 1
)
SELECT
    runs.run_date,
    customer_id,
    last(name ORDER BY winners.run_date) AS name,
    last(upper(replace(city, 'ß', 'SS')) ORDER BY winners.run_date) AS city,
    last(signup_date ORDER BY winners.run_date) AS signup_date,
    last(_load_timestamp ORDER BY winners.run_date) AS _load_timestamp,
    min(winners.run_date) AS inserted_on,
    max(winners.run_date) AS merged_on
FROM run_dates AS runs
JOIN winners ON winners.run_date <= runs.run_date
GROUP BY runs.run_date, customer_id
