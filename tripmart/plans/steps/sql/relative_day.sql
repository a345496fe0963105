-- The days around each staff request.
SELECT request_id, requested_at::DATE - 1 AS ticket_day, requested_at::DATE + 1 AS departure_day
FROM backfill_requests
