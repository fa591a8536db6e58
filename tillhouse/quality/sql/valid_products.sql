-- The latest good row of each product.
-- uses: checked_products
SELECT product_id, product_name, upper(replace(category, 'ß', 'SS')) AS category, price, _load_timestamp
FROM checked_products AS checked
WHERE error_message IS NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY _load_timestamp DESC NULLS LAST, checked.product_name DESC, checked.category DESC, checked.price DESC
) = 1
