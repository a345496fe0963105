-- The carriers' prices on each route and class.
-- uses: priced_offers
SELECT grupoorigemid, grupodestinoid, classe, empresaid, count(*) AS offers,
    min(preco) AS min_price, list_sort(list(preco))[(count(*) + 1) // 2] AS median_price,
    sum(preco) FILTER (km IS NOT NULL) / sum(km) AS price_per_km,
    rank() OVER (PARTITION BY grupoorigemid, grupodestinoid, classe ORDER BY median_price)::INT
        AS price_rank
FROM priced_offers
WHERE grupoorigemid IS NOT NULL AND grupodestinoid IS NOT NULL
GROUP BY grupoorigemid, grupodestinoid, classe, empresaid
