-- Every delivery with its status and the outcome of its records.
-- uses: delivered_records
SELECT file_path, arrived_at,
    CASE
        WHEN NOT regexp_matches(file_path, '^(customers|products|orders|order_items|user_activity)/.*\.csv$')
            THEN 'unmatched'
        WHEN arrived_at > min(arrived_at) OVER (PARTITION BY file_path) THEN 'repeat'
        ELSE 'read'
    END AS status,
    lines, coalesce(loaded, 0) AS loaded_records, coalesce(skipped, 0) AS skipped_records,
    coalesce(ragged, 0) AS ragged_records
FROM (SELECT file_path, arrived_at, count(*) AS lines FROM landing_lines GROUP BY ALL)
LEFT JOIN (
    SELECT file_path, arrived_at, count(*) FILTER (cause IS NULL) AS loaded, count(cause) AS skipped,
        count(*) FILTER (cause IS NULL AND len(fields) <> 4) AS ragged
    FROM delivered_records
    WHERE file_path LIKE '%.csv'
    GROUP BY ALL
) USING (file_path, arrived_at)
