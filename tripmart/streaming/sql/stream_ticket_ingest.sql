-- Each ticket's earliest fetched record.
-- uses: clean_ticket_records
SELECT * EXCLUDE (source)
FROM clean_ticket_records
QUALIFY row_number() OVER (
    PARTITION BY empresa, nomepassageiro, documentopassageiro, datahoravenda, origem, destino,
                 servico, status, poltrona, numerobpe
    ORDER BY source.fetched_at, source.response_id, source.position
) = 1
