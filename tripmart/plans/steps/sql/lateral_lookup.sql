-- The raw records that the requests yield.
-- uses: raw_ticket_records, fetch_tickets
SELECT * EXCLUDE (source) FROM raw_ticket_records
WHERE source.response_id IN (SELECT response_id FROM fetch_tickets)
