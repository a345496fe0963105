-- Each known service on each of 14 days.
-- uses: known_service_list
SELECT *, DATE '2024-04-01' + unnest(range(14))::INT AS trip_date FROM known_service_list
