-- Each request with its raw answer.
-- uses: requests_with_answers
SELECT response_id, empresa_id, servico, trip_date, fetched_at, status_code, error, elapsed_ms,
       body
FROM requests_with_answers
