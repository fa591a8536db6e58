-- The headline figure of each KPI after every run.
-- uses: segmented_snapshots
WITH figures AS (
    SELECT run_date, 'monthly_revenue' AS measure, strftime(order_date, '%Y-%m') AS label,
        sum(total_amount) AS amount, 1 AS divisor
    FROM sales_by_run
    WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2029-12-28'
    GROUP BY run_date, label
    UNION ALL
    SELECT snapshot_date, 'total_segment_revenue', segment, sum(total_spent), 1
    FROM segmented_snapshots
    GROUP BY snapshot_date, segment
    UNION ALL
    SELECT run_date, 'category_aov', category, sum(total_amount), count(DISTINCT order_id)
    FROM sales_by_run
    JOIN product_versions USING (product_id)
    WHERE effective_start_date = product_version_start
    GROUP BY run_date, category
    UNION ALL
    SELECT run_date, 'churn_rate_pct', 'all', 100 * count(*) FILTER (churn_flag = 'Yes'), count(customer_id)
    FROM run_dates
    LEFT JOIN customer_snapshots ON snapshot_date = run_date
    GROUP BY run_date
    UNION ALL
    SELECT run_date, 'user_engagement_rate_pct', 'all',
        (
            SELECT 100 * count(DISTINCT (customer_id, customer_version_start))
            FROM booked_activity_by_run AS booked
            WHERE booked.run_date = runs.run_date AND activity_time::DATE >= booked.run_date - 30
        ),
        (SELECT count(*) FROM customer_snapshots WHERE snapshot_date = runs.run_date)
    FROM run_dates AS runs
)
SELECT run_date, measure, label,
    (((amount * 200)::HUGEINT + divisor) // nullif(2 * divisor, 0) * 0.01)::DECIMAL(38, 2) AS value
FROM figures
