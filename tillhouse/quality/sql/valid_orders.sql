-- The latest good row of each order.
-- uses: checked_orders
SELECT order_id, customer_id, order_date, total_amount, _load_timestamp
FROM checked_orders AS checked
WHERE error_message IS NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY _load_timestamp DESC NULLS LAST,
        checked.customer_id DESC, checked.order_date DESC, checked.total_amount DESC
) = 1
