-- The stored departures with null for values that aren't finite.
SELECT * REPLACE (
        if(isfinite(preco), preco, NULL) AS preco,
        if(isfinite(precooriginal), precooriginal, NULL) AS precooriginal,
        if(isfinite(km), km, NULL) AS km
    ),
    len([v FOR v IN [preco, precooriginal, km] IF NOT isfinite(v)])::INT AS values_replaced
FROM disponibilidade_rota
