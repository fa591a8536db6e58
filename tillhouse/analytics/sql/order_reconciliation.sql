-- The orders whose stated amount differs from the sum of their items.
-- uses: sales_lines
SELECT *, order_total - items_total AS difference
FROM (
    SELECT order_id, orders.customer_id, orders.order_date, orders.total_amount AS order_total,
        count(order_item_id) AS item_count, coalesce(sum(items.total_amount), 0) AS items_total
    FROM valid_orders AS orders
    LEFT JOIN sales_lines AS items USING (order_id)
    GROUP BY ALL
)
WHERE order_total <> items_total
