-- The validated activity table as it stands after each run.
-- uses: run_dates, batched_user_activity
WITH winners AS (
    SELECT *
    FROM batched_user_activity
    WHERE error_message IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, activity_id
        ORDER BY _load_timestamp DESC NULLS LAST, customer_id DESC, activity_type DESC, activity_time DESC
    ) = 1
)
SELECT
    runs.run_date,
    activity_id,
    first(customer_id ORDER BY winners.run_date) AS customer_id,
    last(activity_type ORDER BY winners.run_date) AS activity_type,
    first(activity_time ORDER BY winners.run_date) AS activity_time,
    first(_load_timestamp ORDER BY winners.run_date) AS _load_timestamp,
    min(winners.run_date) AS inserted_on,
    max(winners.run_date) AS merged_on
FROM run_dates AS runs
JOIN winners ON winners.run_date <= runs.run_date
GROUP BY runs.run_date, activity_id
