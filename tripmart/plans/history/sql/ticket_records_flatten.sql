-- The ticket log as a table of records.
-- uses: raw_ticket_records
SELECT source.response_id, source.position::INT AS record_pos, source.trip_date,
    source.fetched_at, * EXCLUDE (source)
FROM raw_ticket_records
