-- The product dimension without history.
-- uses: merged_products
SELECT product_id, product_name, category, price, _load_timestamp AS load_timestamp, inserted_on
FROM merged_products
