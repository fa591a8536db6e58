-- The latest good row of each item.
-- uses: checked_order_items
SELECT order_item_id, order_id, product_id, quantity, _load_timestamp
FROM checked_order_items AS checked
WHERE error_message IS NULL
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY _load_timestamp DESC NULLS LAST, checked.order_id DESC, checked.product_id DESC, checked.quantity DESC
) = 1
