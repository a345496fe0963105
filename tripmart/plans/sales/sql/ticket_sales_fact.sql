-- Each repaired ticket with typed times and amounts, and the first of its departures.
-- uses: ticket_history_repair
WITH sales AS (
    SELECT transacaoid, empresa, servico, origem, destino, status, poltrona, agenciaid,
        CASE WHEN regexp_full_match(datahoravenda, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) \d\d:\d\d')
             THEN try_strptime(datahoravenda, ['%Y-%m-%d %H:%M', '%d/%m/%Y %H:%M']) END AS sold_at,
        CASE WHEN regexp_full_match(datahoraviagem, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) \d\d:\d\d')
             THEN try_strptime(datahoraviagem, ['%Y-%m-%d %H:%M', '%d/%m/%Y %H:%M']) END
             AS departs_at,
        TRY_CAST(replace(regexp_extract(tarifa, '^ *(-?\d{1,10}([.,]\d\d?)?) *$', 1), ',', '.')
            AS DECIMAL(18, 2)) AS tarifa,
        TRY_CAST(replace(regexp_extract(precobase, '^ *(-?\d{1,10}([.,]\d\d?)?) *$', 1), ',', '.')
            AS DECIMAL(18, 2)) AS precobase,
        TRY_CAST(replace(regexp_extract(pedagio, '^ *(-?\d{1,10}([.,]\d\d?)?) *$', 1), ',', '.')
            AS DECIMAL(18, 2)) AS pedagio,
        TRY_CAST(replace(regexp_extract(taxaembarque, '^ *(-?\d{1,10}([.,]\d\d?)?) *$', 1), ',', '.')
            AS DECIMAL(18, 2)) AS taxaembarque,
        TRY_CAST(replace(regexp_extract(outros, '^ *(-?\d{1,10}([.,]\d\d?)?) *$', 1), ',', '.')
            AS DECIMAL(18, 2)) AS outros
    FROM ticket_history_repair
), trips AS (
    SELECT servico, grupoorigemid::VARCHAR AS origem, grupodestinoid::VARCHAR AS destino,
        CASE WHEN regexp_full_match(saida, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) \d\d:\d\d')
             THEN try_strptime(saida, ['%Y-%m-%d %H:%M', '%d/%m/%Y %H:%M']) END AS departs_at,
        empresaid, classe, CASE WHEN isfinite(km) AND km > 0 THEN km END AS km
    FROM disponibilidade_rota
), first_trips AS (
    SELECT * FROM trips
    QUALIFY row_number() OVER (
        PARTITION BY servico, origem, destino, departs_at
        ORDER BY empresaid NULLS LAST, classe NULLS LAST, km NULLS LAST
    ) = 1
)
SELECT sales.*, first_trips.servico IS NOT NULL AS has_departure, empresaid, classe, km
FROM sales LEFT JOIN first_trips USING (servico, origem, destino, departs_at)
