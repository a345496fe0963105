-- The typed records of every accepted row of the lookup log.
-- uses: typed_departure_records
SELECT response_id, source.position::INT AS record_pos, d.* EXCLUDE (source)
FROM typed_departure_records d JOIN availability_responses r ON r.response_id = source.response_id
