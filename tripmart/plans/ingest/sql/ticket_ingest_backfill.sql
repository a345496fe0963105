-- The tickets of two weeks, deduplicated together.
-- uses: answered_ticket_records, known_service_list
SELECT * EXCLUDE (source)
FROM answered_ticket_records
SEMI JOIN known_service_list s ON s.servico = source.servico AND s.empresa_id = source.empresa_id
WHERE source.trip_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-14'
QUALIFY row_number() OVER (
    PARTITION BY empresa, nomepassageiro, documentopassageiro, datahoravenda, origem, destino,
                 servico, status, poltrona, numerobpe
    ORDER BY source.trip_date, source.servico, source.position
) = 1
