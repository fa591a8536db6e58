-- The sales fact after a full load.
-- uses: sales_lines
SELECT * EXCLUDE (category)
FROM sales_lines
