-- One day's tickets of every carrier that has a host, deduplicated within each operator.
-- uses: answered_ticket_records
SELECT operadora, r.* EXCLUDE (source)
FROM answered_ticket_records r
JOIN carrier_hosts h ON h.empresa_id = source.empresa_id
SEMI JOIN disponibilidade_rota d ON d.servico = source.servico AND d.empresaid = source.empresa_id
WHERE source.trip_date = DATE '2024-04-01'
QUALIFY row_number() OVER (
    PARTITION BY operadora, empresa, nomepassageiro, documentopassageiro, datahoravenda, origem,
                 destino, servico, status, poltrona, numerobpe
    ORDER BY source.servico, source.empresa_id, source.position
) = 1
