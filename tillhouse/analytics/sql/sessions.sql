-- Each customer's visits, cut at pauses of more than 30 minutes.
-- uses: typed_activity
WITH paused AS (
    SELECT *,
        coalesce(activity_time > lag(activity_time) OVER own + INTERVAL 30 MINUTE, true) AS begins_session
    FROM typed_activity
    WINDOW own AS (PARTITION BY customer_id ORDER BY activity_time)
),
begun AS (
    SELECT *, max(activity_time) FILTER (begins_session) OVER own AS session_start
    FROM paused
    WINDOW own AS (PARTITION BY customer_id ORDER BY activity_time)
)
SELECT customer_id, session_start, max(activity_time) AS session_end, count(*) AS activities,
    bool_or(kind = 'purchase') AS has_purchase
FROM begun
GROUP BY ALL
