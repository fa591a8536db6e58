-- Revenue and buyers by the city of the booked version and by today's city.
-- uses: merged_sales
WITH sides AS (
    SELECT city, customer_id, total_amount, effective_start_date = customer_version_start AS is_booked, is_current
    FROM merged_sales
    JOIN customer_versions USING (customer_id)
)
SELECT city,
    coalesce(sum(total_amount) FILTER (is_booked), 0) AS booked_revenue,
    count(DISTINCT customer_id) FILTER (is_booked) AS booked_buyers,
    coalesce(sum(total_amount) FILTER (is_current), 0) AS current_revenue,
    count(DISTINCT customer_id) FILTER (is_current) AS current_buyers
FROM sides
WHERE is_booked OR is_current
GROUP BY city
