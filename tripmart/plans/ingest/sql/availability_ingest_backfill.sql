-- Twenty days of departures on the routes of the ticket backfill.
-- uses: typed_departure_records, ticket_ingest_backfill
SELECT * EXCLUDE (source)
FROM typed_departure_records
SEMI JOIN ticket_ingest_backfill t ON t.origem = source.origem AND t.destino = source.destino
WHERE source.dia BETWEEN DATE '2024-04-03' AND DATE '2024-04-22'
QUALIFY row_number() OVER (
    PARTITION BY servico, rutaid, prefixolinha, marcaid, grupo, grupoorigemid, grupodestinoid,
                 saida, datacorrida, poltronastotal, empresaid, chegada
    ORDER BY source
) = 1
