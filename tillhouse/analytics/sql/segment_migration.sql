-- Moves between segments, and into and out of churn, from each snapshot to the next.
-- uses: segmented_snapshots
SELECT later.snapshot_date, coalesce(earlier.segment, 'New') AS from_segment, later.segment AS to_segment,
    count(*) AS customers,
    count(*) FILTER (earlier.churn_flag = 'No' AND later.churn_flag = 'Yes') AS newly_churned,
    count(*) FILTER (earlier.churn_flag = 'Yes' AND later.churn_flag = 'No') AS won_back
FROM (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS run_before FROM run_dates)
JOIN segmented_snapshots AS later ON later.snapshot_date = run_date
LEFT JOIN segmented_snapshots AS earlier
    ON earlier.snapshot_date = run_before AND earlier.customer_id = later.customer_id
WHERE run_before IS NOT NULL
GROUP BY ALL
