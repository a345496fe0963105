-- Every change of a departure's price.
-- uses: typed_departure_records
WITH observations AS (
    SELECT * FROM typed_departure_records
    WHERE COLUMNS(['empresaid', 'servico', 'grupoorigemid', 'grupodestinoid', 'saida', 'preco'])
        IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY empresaid, servico, grupoorigemid, grupodestinoid, saida, source.response_id
        ORDER BY source.position
    ) = 1
)
SELECT empresaid, servico, grupoorigemid, grupodestinoid, saida, source.response_id,
    source.fetched_at, lag(preco) OVER departure AS previous_preco, preco,
    lag(poltronaslivres::BIGINT) OVER departure - poltronaslivres AS seats_sold
FROM observations
WINDOW departure AS (
    PARTITION BY empresaid, servico, grupoorigemid, grupodestinoid, saida
    ORDER BY source.fetched_at, source.response_id
)
QUALIFY preco <> previous_preco
