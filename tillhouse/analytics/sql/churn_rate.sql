-- The share of churned customers in the snapshot.
-- uses: customer_snapshot
SELECT churned AS churned_customers, everyone AS total_customers,
    ((churned * 20000 + everyone) // nullif(2 * everyone, 0) * 0.01)::DECIMAL(5, 2) AS churn_rate_pct
FROM (SELECT count(*) FILTER (churn_flag = 'Yes') AS churned, count(*) AS everyone FROM customer_snapshot)
