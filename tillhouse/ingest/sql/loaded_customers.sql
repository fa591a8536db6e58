-- The customer records that load from the plain CSV files.
-- uses: delivered_records
SELECT file_path, line_no,
    fields[1] AS customer_id, fields[2] AS name, fields[3] AS city, fourth_as_date AS signup_date,
    arrived_at AS _load_timestamp
FROM delivered_records
WHERE entity = 'customers' AND file_path LIKE '%.csv' AND cause IS NULL
