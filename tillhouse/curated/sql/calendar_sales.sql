-- The sales dated within the calendar.
-- uses: sales_lines
SELECT *
FROM sales_lines
WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2029-12-28'
