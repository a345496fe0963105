-- How each trip's last answer differs from its first.
-- uses: parsed_ticket_responses, clean_ticket_records
WITH trips AS (
    SELECT empresa_id, servico, trip_date,
        first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
        last(response_id ORDER BY fetched_at, response_id) AS last_response_id
    FROM parsed_ticket_responses
    WHERE records IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
), tickets AS (
    SELECT source.response_id, to_json(row(*COLUMNS(* EXCLUDE (source))))::VARCHAR AS ticket,
        to_json([empresa, nomepassageiro, documentopassageiro, datahoravenda, origem, destino,
                 servico, status, poltrona, numerobpe])::VARCHAR AS key
    FROM clean_ticket_records
    QUALIFY row_number() OVER (PARTITION BY source.response_id, key ORDER BY source.position) = 1
), answers AS (
    SELECT response_id, list(key) AS keys, list(ticket) AS tickets FROM tickets GROUP BY ALL
), compared AS (
    SELECT trips.*, coalesce(len(a.keys), 0) AS early, coalesce(len(b.keys), 0) AS late,
        coalesce(len(list_intersect(a.keys, b.keys)), 0) AS in_both,
        coalesce(len(list_intersect(a.tickets, b.tickets)), 0) AS unchanged
    FROM trips
    LEFT JOIN answers a ON a.response_id = first_response_id
    LEFT JOIN answers b ON b.response_id = last_response_id
)
SELECT empresa_id, servico, trip_date, first_response_id, last_response_id,
    late - in_both AS added, early - in_both AS removed, in_both - unchanged AS changed, unchanged
FROM compared
