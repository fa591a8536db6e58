-- The latest good row of each customer.
-- uses: checked_customers
SELECT customer_id, name, upper(replace(city, 'ß', 'SS')) AS city, signup_date, _load_timestamp
FROM checked_customers AS checked
WHERE error_message IS NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY _load_timestamp DESC NULLS LAST, checked.name DESC, checked.city DESC, checked.signup_date DESC
) = 1
