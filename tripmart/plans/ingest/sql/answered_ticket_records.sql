-- The cleaned records of each request's earliest response.
-- uses: clean_ticket_records, earliest_ticket_responses
SELECT * FROM clean_ticket_records
WHERE source.response_id IN (SELECT response_id FROM earliest_ticket_responses)
