-- The validated product table as it stands after each run.
-- uses: run_dates, batched_products
WITH winners AS (
    SELECT *
    FROM batched_products
    WHERE error_message IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, product_id
        ORDER BY _load_timestamp DESC NULLS LAST, product_name DESC, category DESC, price DESC
    ) = 1
)
SELECT
    runs.run_date,
    product_id,
    first(product_name ORDER BY winners.run_date) AS product_name,
    last(upper(replace(category, 'ß', 'SS')) ORDER BY winners.run_date) AS category,
    last(price ORDER BY winners.run_date) AS price,
    first(_load_timestamp ORDER BY winners.run_date) AS _load_timestamp,
    min(winners.run_date) AS inserted_on,
    max(winners.run_date) AS merged_on
FROM run_dates AS runs
JOIN winners ON winners.run_date <= runs.run_date
GROUP BY runs.run_date, product_id
