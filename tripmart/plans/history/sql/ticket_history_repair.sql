-- The least repaired row of each stored ticket.
-- uses: stored_tickets
SELECT *, count(*) OVER same_key AS copies,
    CASE WHEN regexp_full_match(datahoraviagem, '\d{4}-\d\d-\d\d \d\d:\d\d')
         THEN try_strptime(datahoraviagem, '%Y-%m-%d %H:%M') END::DATE AS trip_date
FROM (
    SELECT * REPLACE (
        regexp_replace(transacaoidoriginal, '^(\d+)[.]0$', '\1') AS transacaoidoriginal,
        regexp_replace(estacaoid, '^(\d+)[.]0$', '\1') AS estacaoid
    )
    FROM stored_tickets
) repaired
WINDOW same_key AS (
    PARTITION BY empresa, nomepassageiro, documentopassageiro, datahoravenda, origem, destino,
                 servico, status, poltrona, numerobpe
)
QUALIFY row_number() OVER (same_key ORDER BY repaired) = 1
