-- The records of the plain CSV files that do not load.
-- uses: delivered_records
SELECT entity, file_path, line_no, line_text, cause
FROM delivered_records
WHERE file_path LIKE '%.csv' AND cause IS NOT NULL
