-- The cleaned records of every row of the ticket log.
-- uses: clean_ticket_records
SELECT t.* EXCLUDE (source)
FROM clean_ticket_records t JOIN ticket_responses r ON r.response_id = source.response_id
