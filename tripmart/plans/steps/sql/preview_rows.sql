-- The first five of those records in lookup order.
-- uses: typed_departure_records
SELECT d.* EXCLUDE (source)
FROM typed_departure_records d JOIN availability_responses r ON r.response_id = source.response_id
ORDER BY source
LIMIT 5
