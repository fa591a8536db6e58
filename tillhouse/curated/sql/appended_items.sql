-- Each item with the quantity and price of the run that inserted it.
-- uses: order_items_by_run
SELECT order_item_id, order_id, product_id, quantity, (quantity::HUGEINT * price)::DECIMAL(38, 2) AS item_total,
    run_date AS appended_on
FROM order_items_by_run AS items
JOIN products_by_run USING (run_date, product_id)
WHERE run_date = items.inserted_on
