-- The dated runs, each with the load stamps that it takes. Rows without a stamp go with the first.
SELECT *
FROM (VALUES
    (DATE '2024-12-31', TIMESTAMP '-infinity', TIMESTAMP '2025-01-01'),
    (DATE '2025-03-31', TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01'),
    (DATE '2025-06-30', TIMESTAMP '2025-04-01', TIMESTAMP 'infinity')
) AS runs (run_date, loaded_from, loaded_before)
