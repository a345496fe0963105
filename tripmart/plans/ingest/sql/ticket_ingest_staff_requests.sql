-- The tickets of the trips that staff have asked for.
-- uses: answered_ticket_records, backfill_request_days
SELECT * EXCLUDE (source)
FROM answered_ticket_records t
SEMI JOIN backfill_request_days d
    ON d.empresa_id = t.source.empresa_id AND d.servico = t.source.servico
    AND d.dia::DATE = t.source.trip_date
QUALIFY row_number() OVER (
    PARTITION BY empresa, nomepassageiro, documentopassageiro, datahoravenda, origem, destino,
                 servico, status, poltrona, numerobpe
    ORDER BY source
) = 1
