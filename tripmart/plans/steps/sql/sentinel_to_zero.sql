-- The ids in every row of the ticket log, '0' where unknown.
-- uses: raw_ticket_records
SELECT response_id, source.position::INT AS record_pos,
    if(NOT regexp_matches(agenciaid, 'inf|nan|NaN'), agenciaid, '0') AS agenciaid,
    if(NOT regexp_matches(usuarioid, 'inf|nan|NaN'), usuarioid, '0') AS usuarioid
FROM raw_ticket_records JOIN ticket_responses r ON r.response_id = source.response_id
