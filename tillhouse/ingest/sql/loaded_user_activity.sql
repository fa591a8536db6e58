-- The activity records that load from the plain CSV files.
-- uses: delivered_records
SELECT file_path, line_no,
    fields[1] AS activity_id, fields[2] AS customer_id, fields[3] AS activity_type, fourth_as_time AS activity_time,
    arrived_at AS _load_timestamp
FROM delivered_records
WHERE entity = 'user_activity' AND file_path LIKE '%.csv' AND cause IS NULL
