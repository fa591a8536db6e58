-- The true counts that the rolling engagement sketches estimate.
-- uses: typed_activity
SELECT days.activity_date, activities, count(DISTINCT customer_id) AS active_customers
FROM (SELECT activity_date, count(*) AS activities FROM typed_activity GROUP BY ALL) AS days
JOIN (SELECT DISTINCT customer_id, activity_date FROM typed_activity) AS visits
    ON visits.activity_date BETWEEN days.activity_date - 30 AND days.activity_date
GROUP BY ALL
