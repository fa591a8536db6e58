-- Every record of each path's first delivery: its fields as text, and the cause if it does not load.
WITH lines AS (
    SELECT *, split_part(file_path, '/', 1) AS entity
    FROM landing_lines
    WHERE regexp_matches(file_path, '^(customers|products|orders|order_items|user_activity)/')
    QUALIFY arrived_at = min(arrived_at) OVER (PARTITION BY file_path)
),
written AS (
    SELECT *, regexp_extract_all(',' || line_text, ', *("(?:[^"]|"")*" *|[^," ][^,]*|)') AS pieces
    FROM lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
),
split AS (
    SELECT *,
        array_to_string(pieces, '') <> ',' || line_text AS is_broken,
        [
            if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), nullif(piece, ''))
            FOR piece IN [trim(with_comma[2:], ' ') FOR with_comma IN pieces]
        ] AS fields
    FROM written
),
converted AS (
    SELECT *,
        try_cast(regexp_extract(fields[3], '^\d{4}-\d\d-\d\d$') AS DATE) AS third_as_date,
        try_cast(regexp_extract(fields[4], '^\d{4}-\d\d-\d\d$') AS DATE) AS fourth_as_date,
        try_cast(regexp_extract(fields[4], '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS fourth_as_money,
        try_cast(try_cast(regexp_extract(fields[4], '^[+-]?\d+(\.\d+)?$') AS DECIMAL(38, 0)) AS BIGINT)
            AS fourth_as_count,
        try_cast(
            regexp_extract(fields[4], '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP
        ) AS fourth_as_time
    FROM split
)
SELECT * EXCLUDE (pieces, is_broken),
    CASE
        WHEN is_broken THEN 'quoting'
        WHEN entity = 'orders' AND fields[3] IS NOT NULL AND third_as_date IS NULL THEN 'order_date'
        WHEN fields[4] IS NULL THEN NULL
        WHEN entity = 'customers' AND fourth_as_date IS NULL THEN 'signup_date'
        WHEN entity = 'products' AND fourth_as_money IS NULL THEN 'price'
        WHEN entity = 'orders' AND fourth_as_money IS NULL THEN 'total_amount'
        WHEN entity = 'order_items' AND fourth_as_count IS NULL THEN 'quantity'
        WHEN entity = 'user_activity' AND fourth_as_time IS NULL THEN 'activity_time'
    END AS cause
FROM converted
