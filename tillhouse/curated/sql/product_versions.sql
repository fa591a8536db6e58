-- The product history: a version begins in every run that finds other tracked values than the run before.
-- uses: products_by_run
WITH beginnings AS (
    SELECT product_id, product_name, category, price, run_date AS effective_start_date
    FROM products_by_run
    QUALIFY (product_name, category, price) IS DISTINCT FROM
        lag((product_name, category, price)) OVER (PARTITION BY product_id ORDER BY run_date)
)
SELECT *, lead(effective_start_date) OVER later AS effective_end_date,
    lead(effective_start_date) OVER later IS NULL AS is_current
FROM beginnings
WINDOW later AS (PARTITION BY product_id ORDER BY effective_start_date)
