-- The validated order table as it stands after each run.
-- uses: run_dates, batched_orders
WITH winners AS (
    SELECT *
    FROM batched_orders
    WHERE error_message IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, order_id
        ORDER BY _load_timestamp DESC NULLS LAST, customer_id DESC, order_date DESC, total_amount DESC
    ) = 1
)
SELECT
    runs.run_date,
    order_id,
    first(customer_id ORDER BY winners.run_date) AS customer_id,
    first(order_date ORDER BY winners.run_date) AS order_date,
    last(total_amount ORDER BY winners.run_date) AS total_amount,
    first(_load_timestamp ORDER BY winners.run_date) AS _load_timestamp,
    min(winners.run_date) AS inserted_on,
    max(winners.run_date) AS merged_on
FROM run_dates AS runs
JOIN winners ON winners.run_date <= runs.run_date
GROUP BY runs.run_date, order_id
