-- The records that load from the gzip archives, with their fields as text.
-- uses: delivered_records
SELECT entity, file_path, line_no,
    fields[1] AS field_1, fields[2] AS field_2, fields[3] AS field_3, fields[4] AS field_4
FROM delivered_records
WHERE file_path LIKE '%.csv.gz' AND cause IS NULL
