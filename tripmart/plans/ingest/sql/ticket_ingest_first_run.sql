-- The tickets of a first run, whose services come from staff requests.
-- uses: answered_ticket_records
SELECT * EXCLUDE (source)
FROM answered_ticket_records
SEMI JOIN (
    SELECT servico, arg_min(empresa_id, request_id) AS empresa_id
    FROM backfill_requests
    WHERE empresa_id IS NOT NULL
    GROUP BY servico
) s ON s.servico = source.servico AND s.empresa_id = source.empresa_id
WHERE source.trip_date = DATE '2024-04-01'
QUALIFY row_number() OVER (
    PARTITION BY empresa, nomepassageiro, documentopassageiro, datahoravenda, origem, destino,
                 servico, status, poltrona, numerobpe
    ORDER BY source.trip_date, source.servico, source.position
) = 1
