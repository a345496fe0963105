-- The stored departures with the newest looked-up version of each merged in.
-- uses: typed_departure_records
WITH both_sides AS (
    SELECT *, count(source) OVER same_key AS fetched, count(*) OVER same_key AS versions,
        row_number() OVER (
            same_key ORDER BY source.fetched_at DESC, source.response_id DESC, source.position
        ) AS place
    FROM (
        SELECT * FROM disponibilidade_rota UNION ALL BY NAME SELECT * FROM typed_departure_records
    )
    WINDOW same_key AS (
        PARTITION BY servico, rutaid, prefixolinha, marcaid, grupo, grupoorigemid,
                     grupodestinoid, saida, datacorrida, poltronastotal, empresaid, chegada
    )
)
SELECT * EXCLUDE (source, fetched, versions, place), source.fetched_at,
    CASE fetched WHEN 0 THEN 'kept' WHEN versions THEN 'inserted' ELSE 'updated' END
        AS merge_action
FROM both_sides
WHERE fetched = 0 OR place = 1
