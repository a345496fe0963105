-- The cleaned ids in every row of the ticket log.
-- uses: clean_ticket_records
SELECT response_id, source.position::INT AS record_pos, agenciaid, usuarioid
FROM clean_ticket_records JOIN ticket_responses r ON r.response_id = source.response_id
