-- Each request's outcome with three attempts.
-- uses: parsed_ticket_responses
WITH attempts AS (
    SELECT *, fetched_at::DATE AS run_date, row_number() OVER request AS attempt,
        count(*) FILTER (status_code <> 200) OVER request AS pauses
    FROM parsed_ticket_responses
    WINDOW request AS (
        PARTITION BY empresa_id, servico, trip_date, fetched_at::DATE
        ORDER BY fetched_at, response_id
    )
)
SELECT empresa_id, servico, trip_date, run_date,
    CASE WHEN records IS NOT NULL THEN 'ok'
         WHEN status_code = 200 THEN 'unreadable'
         WHEN status_code IS NULL THEN 'error'
         ELSE 'refused' END AS outcome,
    attempt::INT AS attempts, response_id, status_code,
    (240 * pauses)::INT AS pause_seconds, coalesce(len(records), 0)::INT AS records
FROM attempts
WHERE attempt <= 3 AND pauses - coalesce(status_code <> 200, false)::INT = attempt - 1
QUALIFY attempt = max(attempt) OVER (PARTITION BY empresa_id, servico, trip_date, run_date)
