-- The item records that load from the plain CSV files.
-- uses: delivered_records
SELECT file_path, line_no,
    fields[1] AS order_item_id, fields[2] AS order_id, fields[3] AS product_id, fourth_as_count AS quantity,
    arrived_at AS _load_timestamp
FROM delivered_records
WHERE entity = 'order_items' AND file_path LIKE '%.csv' AND cause IS NULL
