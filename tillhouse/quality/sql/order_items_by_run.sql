-- The validated item table as it stands after each run.
-- uses: run_dates, batched_order_items
WITH winners AS (
    SELECT *
    FROM batched_order_items
    WHERE error_message IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, order_item_id
        ORDER BY _load_timestamp DESC NULLS LAST, order_id DESC, product_id DESC, quantity DESC
    ) = 1
)
SELECT
    runs.run_date,
    order_item_id,
    first(order_id ORDER BY winners.run_date) AS order_id,
    first(product_id ORDER BY winners.run_date) AS product_id,
    last(quantity ORDER BY winners.run_date) AS quantity,
    first(_load_timestamp ORDER BY winners.run_date) AS _load_timestamp,
    min(winners.run_date) AS inserted_on,
    max(winners.run_date) AS merged_on
FROM run_dates AS runs
JOIN winners ON winners.run_date <= runs.run_date
GROUP BY runs.run_date, order_item_id
