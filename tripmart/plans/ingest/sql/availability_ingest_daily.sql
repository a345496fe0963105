-- The departures that the run of 2024-04-02 appends.
-- uses: typed_departure_records, ticket_ingest_daily
SELECT * EXCLUDE (source)
FROM typed_departure_records
SEMI JOIN ticket_ingest_daily t ON t.origem = source.origem AND t.destino = source.destino
WHERE source.dia = DATE '2024-04-03' AND source.fetched_at::DATE = DATE '2024-04-02'
QUALIFY row_number() OVER (
    PARTITION BY servico, rutaid, prefixolinha, marcaid, grupo, grupoorigemid, grupodestinoid,
                 saida, datacorrida, poltronastotal, empresaid, chegada
    ORDER BY source
) = 1
