-- Every path, with the start that takes it: the first by the default patterns, or the second by wider ones.
-- uses: delivered_records
WITH paths AS (
    SELECT DISTINCT file_path,
        CASE
            WHEN regexp_full_match(file_path, '(customers|products|orders|order_items|user_activity)/.*\.csv') THEN 1
            WHEN regexp_full_match(file_path, '(customers|products)/.*\.CSV|(orders|order_items)/.*\.csv\.gz') THEN 2
        END AS taken_in
    FROM landing_lines
)
SELECT file_path, if(taken_in > 0, split_part(file_path, '/', 1), NULL) AS entity, taken_in,
    if(taken_in > 0, coalesce(loaded, 0), 0) AS loaded_records
FROM paths
LEFT JOIN (SELECT file_path, count(*) AS loaded FROM delivered_records WHERE cause IS NULL GROUP BY ALL) USING (file_path)
