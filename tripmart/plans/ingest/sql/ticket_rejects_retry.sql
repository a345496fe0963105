-- What two retries make of each request that a backfill of two weeks rejects.
-- uses: clean_ticket_records, known_service_list, parsed_ticket_responses
WITH requests AS (
    SELECT *, DATE '2024-04-01' + unnest(range(14))::INT AS trip_date FROM known_service_list
), turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY empresa_id, servico, trip_date ORDER BY fetched_at, response_id
    ) - 1 AS retry
    FROM parsed_ticket_responses
), closing AS (
    SELECT * FROM turns SEMI JOIN requests USING (empresa_id, servico, trip_date)
    WHERE retry <= 2 AND records IS NOT NULL
    QUALIFY retry = min(retry) OVER (PARTITION BY empresa_id, servico, trip_date)
), appended AS (
    SELECT closing.response_id
    FROM clean_ticket_records t JOIN closing ON closing.response_id = t.source.response_id
    QUALIFY row_number() OVER (
        PARTITION BY empresa, nomepassageiro, documentopassageiro, datahoravenda, origem, destino,
                     t.servico, status, poltrona, numerobpe
        ORDER BY retry, t.source
    ) = 1
)
SELECT empresa_id, servico, trip_date, coalesce(retry, 2)::INT AS retries,
    retry IS NOT NULL AS recovered, response_id, coalesce(len(records), 0) AS records_read,
    (SELECT count(*) FROM appended WHERE response_id = closing.response_id) AS tickets_appended
FROM requests LEFT JOIN closing USING (empresa_id, servico, trip_date)
WHERE retry IS DISTINCT FROM 0
