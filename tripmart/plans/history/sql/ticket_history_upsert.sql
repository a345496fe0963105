-- The stored tickets with the newest fetched version of each merged in.
-- uses: stored_tickets, clean_ticket_records
WITH both_sides AS (
    SELECT *, count(source) OVER same_key AS fetched, count(*) OVER same_key AS versions,
        row_number() OVER (
            same_key ORDER BY source.fetched_at DESC, source.response_id DESC, source.position
        ) AS place
    FROM (SELECT * FROM stored_tickets UNION ALL BY NAME SELECT * FROM clean_ticket_records)
    WINDOW same_key AS (
        PARTITION BY empresa, nomepassageiro, documentopassageiro, datahoravenda, origem,
                     destino, servico, status, poltrona, numerobpe
    )
)
SELECT * EXCLUDE (source, fetched, versions, place),
    CASE fetched WHEN 0 THEN 'kept' WHEN versions THEN 'inserted' ELSE 'updated' END
        AS merge_action
FROM both_sides
WHERE fetched = 0 OR place = 1
