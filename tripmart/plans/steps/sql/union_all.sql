-- The stored departures and those of every row of the lookup log.
-- uses: typed_departure_records
SELECT * FROM disponibilidade_rota
UNION ALL BY NAME
SELECT d.* EXCLUDE (source), source.fetched_at
FROM typed_departure_records d JOIN availability_responses r ON r.response_id = source.response_id
