-- The validated customers, each with its number of good raw rows.
-- uses: valid_customers
SELECT *
FROM valid_customers
JOIN (
    SELECT customer_id, count(*) AS good_rows FROM checked_customers WHERE error_message IS NULL GROUP BY ALL
) USING (customer_id)
