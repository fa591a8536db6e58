-- The order records that load from the plain CSV files.
-- uses: delivered_records
SELECT file_path, line_no,
    fields[1] AS order_id, fields[2] AS customer_id, third_as_date AS order_date, fourth_as_money AS total_amount,
    arrived_at AS _load_timestamp
FROM delivered_records
WHERE entity = 'orders' AND file_path LIKE '%.csv' AND cause IS NULL
