-- Per day, the customers with any chain of the funnel's stages at strictly rising times.
-- uses: typed_activity
WITH seen AS (FROM typed_activity WHERE kind = 'view'),
cart AS (
    FROM (FROM typed_activity WHERE kind = 'add_to_cart') AS step
    SEMI JOIN seen ON step.customer_id = seen.customer_id AND step.activity_date = seen.activity_date
        AND step.activity_time > seen.activity_time
),
till AS (
    FROM (FROM typed_activity WHERE kind = 'checkout') AS step
    SEMI JOIN cart ON step.customer_id = cart.customer_id AND step.activity_date = cart.activity_date
        AND step.activity_time > cart.activity_time
),
paid AS (
    FROM (FROM typed_activity WHERE kind = 'purchase') AS step
    SEMI JOIN till ON step.customer_id = till.customer_id AND step.activity_date = till.activity_date
        AND step.activity_time > till.activity_time
)
SELECT
    activity_date,
    count(DISTINCT customer_id) FILTER (kind = 'view') AS viewed,
    count(DISTINCT customer_id) FILTER (kind = 'add_to_cart') AS carted,
    count(DISTINCT customer_id) FILTER (kind = 'checkout') AS checked_out,
    count(DISTINCT customer_id) FILTER (kind = 'purchase') AS purchased
FROM (FROM seen UNION ALL FROM cart UNION ALL FROM till UNION ALL FROM paid)
GROUP BY ALL
