-- The first record of each ticket in all answers.
-- uses: answered_ticket_records
SELECT * EXCLUDE (source) FROM answered_ticket_records
QUALIFY row_number() OVER (
    PARTITION BY empresa, nomepassageiro, documentopassageiro, datahoravenda, origem, destino,
                 servico, status, poltrona, numerobpe
    ORDER BY source
) = 1
