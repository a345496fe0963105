-- The tickets in the first usable response of each request whose first response failed.
-- uses: clean_ticket_records, earliest_ticket_responses
WITH second_chances AS (
    SELECT first(later.response_id ORDER BY later.fetched_at, later.response_id) AS response_id
    FROM earliest_ticket_responses failed
    JOIN parsed_ticket_responses later USING (empresa_id, servico, trip_date)
    WHERE failed.records IS NULL AND later.records IS NOT NULL
    GROUP BY empresa_id, servico, trip_date
)
SELECT * EXCLUDE (source)
FROM clean_ticket_records
WHERE source.response_id IN (SELECT response_id FROM second_chances)
QUALIFY row_number() OVER (
    PARTITION BY empresa, nomepassageiro, documentopassageiro, datahoravenda, origem, destino,
                 servico, status, poltrona, numerobpe
    ORDER BY source
) = 1
