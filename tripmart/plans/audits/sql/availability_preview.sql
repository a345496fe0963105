-- The first five records of each day's lookups.
-- uses: typed_departure_records
SELECT source.fetched_at::DATE AS run_date,
    row_number() OVER (PARTITION BY run_date ORDER BY source)::INT AS row_no, * EXCLUDE (source)
FROM typed_departure_records
WHERE source.dia = source.fetched_at::DATE + 1
QUALIFY row_no <= 5
