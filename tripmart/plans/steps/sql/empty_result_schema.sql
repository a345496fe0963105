-- The departures in those responses.
-- uses: fetch_availability, typed_departure_records
SELECT d.* EXCLUDE (source)
FROM typed_departure_records d JOIN fetch_availability r ON r.response_id = source.response_id
