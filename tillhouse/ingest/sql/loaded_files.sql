-- Each plain CSV file with a loaded record.
-- uses: delivered_records
SELECT entity, file_path, count(*) AS loaded_records, count(DISTINCT fields[1]) AS distinct_keys,
    arrived_at AS _load_timestamp
FROM delivered_records
WHERE file_path LIKE '%.csv' AND cause IS NULL
GROUP BY ALL
