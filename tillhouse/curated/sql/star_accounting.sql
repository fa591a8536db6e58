-- The rows that each run inserts and changes in each table of the star.
-- uses: customer_snapshots
WITH states AS (
    SELECT run_date, 'fact_sales' AS table_name, order_item_id AS id, (quantity, total_amount)::VARCHAR AS content
    FROM sales_by_run
    UNION ALL
    SELECT run_date, 'fact_customer_activity', activity_id, activity_type FROM booked_activity_by_run
),
events AS (
    SELECT run_date, table_name,
        CASE WHEN lag(content) OVER own IS NULL THEN 'insert'
            WHEN lag(content) OVER own <> content THEN 'change' END AS event
    FROM states
    WINDOW own AS (PARTITION BY table_name, id ORDER BY run_date)
    UNION ALL SELECT effective_start_date, 'dim_customer', 'insert' FROM customer_versions
    UNION ALL SELECT effective_end_date, 'dim_customer', 'change' FROM customer_versions WHERE NOT is_current
    UNION ALL SELECT effective_start_date, 'dim_product', 'insert' FROM product_versions
    UNION ALL SELECT effective_end_date, 'dim_product', 'change' FROM product_versions WHERE NOT is_current
    UNION ALL SELECT snapshot_date, 'fact_customer_summary', 'insert' FROM customer_snapshots
    UNION ALL
    SELECT run_date,
        unnest(['dim_customer', 'dim_product', 'fact_sales', 'fact_customer_activity', 'fact_customer_summary']), NULL
    FROM run_dates
),
counts AS (
    SELECT run_date, table_name, count(*) FILTER (event = 'insert') AS rows_inserted,
        count(*) FILTER (event = 'change') AS rows_changed
    FROM events
    GROUP BY ALL
)
SELECT *, (sum(rows_inserted) OVER (PARTITION BY table_name ORDER BY run_date))::BIGINT AS table_rows
FROM counts
