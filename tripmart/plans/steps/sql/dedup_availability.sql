-- The first record of each departure.
-- uses: typed_departure_records
SELECT * EXCLUDE (source) FROM typed_departure_records
QUALIFY row_number() OVER (
    PARTITION BY servico, rutaid, prefixolinha, marcaid, grupo, grupoorigemid, grupodestinoid,
                 saida, datacorrida, poltronastotal, empresaid, chegada
    ORDER BY source
) = 1
