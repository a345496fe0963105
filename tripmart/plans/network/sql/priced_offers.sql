-- The distinct stored departures with a carrier and a real price.
SELECT * REPLACE (upper(trim(classe, ' ')) AS classe, if(isfinite(km) AND km > 0, km, NULL) AS km)
FROM (SELECT DISTINCT * FROM disponibilidade_rota)
WHERE empresaid IS NOT NULL AND isfinite(preco) AND preco > 0
