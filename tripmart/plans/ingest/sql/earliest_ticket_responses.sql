-- The response that answers each logged request.
-- uses: parsed_ticket_responses
SELECT * FROM parsed_ticket_responses
QUALIFY row_number() OVER (
    PARTITION BY empresa_id, servico, trip_date ORDER BY fetched_at, response_id
) = 1
