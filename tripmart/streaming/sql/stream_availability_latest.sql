-- Each departure's newest record.
-- uses: typed_departure_records
SELECT * EXCLUDE (source), min(source.fetched_at) OVER same_key AS first_seen,
    max(source.fetched_at) OVER same_key AS last_seen
FROM typed_departure_records
WINDOW same_key AS (
    PARTITION BY servico, rutaid, prefixolinha, marcaid, grupo, grupoorigemid, grupodestinoid,
                 saida, datacorrida, poltronastotal, empresaid, chegada
)
QUALIFY row_number() OVER (
    same_key ORDER BY source.fetched_at DESC, source.response_id DESC, source.position
) = 1
