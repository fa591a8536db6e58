-- Per product, revenue at today's price against revenue at the price valid on each order date.
-- uses: merged_sales
WITH dated AS (
    SELECT product_id, quantity, total_amount, greatest(order_date, inserted_on) AS priced_on
    FROM merged_sales
    JOIN merged_products USING (product_id)
)
SELECT product_id, count(*) AS sale_count, sum(total_amount) AS repriced_revenue,
    sum(quantity::HUGEINT * price) AS historic_revenue,
    sum(total_amount - quantity::HUGEINT * price) AS repricing_effect
FROM dated
JOIN product_versions AS versions USING (product_id)
WHERE versions.effective_start_date <= priced_on AND priced_on < coalesce(versions.effective_end_date, 'infinity')
GROUP BY product_id
