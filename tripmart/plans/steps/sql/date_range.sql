-- The days of the readable ranges.
-- uses: backfill_request_days
SELECT request_id, dia::DATE AS trip_date FROM backfill_request_days WHERE source = 'range'
