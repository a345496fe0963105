-- Each sale with the last offer before it.
-- uses: raw_ticket_records, typed_departure_records
WITH sales AS (
    SELECT *,
        CASE WHEN regexp_full_match(datahoravenda, '\d{4}-\d\d-\d\d \d\d:\d\d')
             THEN try_strptime(datahoravenda, '%Y-%m-%d %H:%M') END AS sold_at
    FROM raw_ticket_records
    WHERE status IN ('V', 'T') AND transacaoid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transacaoid ORDER BY source.fetched_at, source.response_id, source.position
    ) = 1
)
SELECT transacaoid,
    CASE WHEN regexp_full_match(trim(tarifa, ' '), '-?[0-9]{1,10}([.][0-9]{1,2})?')
         THEN trim(tarifa)::DECIMAL(18, 2) END AS fare,
    preco AS offered_price, o.source.fetched_at AS offered_at
FROM sales
LEFT JOIN typed_departure_records o
    ON o.servico = sales.servico AND grupoorigemid::VARCHAR = origem
    AND grupodestinoid::VARCHAR = destino AND saida = datahoraviagem
    AND preco IS NOT NULL AND o.source.fetched_at <= sold_at
QUALIFY row_number() OVER (
    PARTITION BY transacaoid
    ORDER BY o.source.fetched_at DESC, o.source.response_id DESC, o.source.position
) = 1
