-- The typed dates, zero-padded.
SELECT request_id, TRY_CAST(regexp_extract(
    regexp_replace(COLUMNS('data_'), '^0000.*', ''), '^\d{4}-\d\d?-\d\d?$'
) AS DATE)::VARCHAR
FROM backfill_requests
