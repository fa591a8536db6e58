-- The product records that load from the plain CSV files.
-- uses: delivered_records
SELECT file_path, line_no,
    fields[1] AS product_id, fields[2] AS product_name, fields[3] AS category, fourth_as_money AS price,
    arrived_at AS _load_timestamp
FROM delivered_records
WHERE entity = 'products' AND file_path LIKE '%.csv' AND cause IS NULL
