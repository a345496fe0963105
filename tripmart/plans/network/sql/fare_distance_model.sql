-- Each carrier's and class's line of price on distance.
-- uses: priced_offers
WITH fitted AS (
    SELECT *, regr_intercept(preco, km) OVER class AS base, regr_slope(preco, km) OVER class AS rate
    FROM priced_offers
    WHERE classe IS NOT NULL AND km IS NOT NULL
    WINDOW class AS (PARTITION BY empresaid, classe)
), lines AS (
    SELECT empresaid, classe, count(*) AS offers, count(DISTINCT km) AS distances,
        min(base) AS base, min(rate) AS rate, sqrt(avg(pow(preco - base - rate * km, 2))) AS error
    FROM fitted
    GROUP BY empresaid, classe
)
SELECT empresaid, classe, offers,
    CASE WHEN distances > 1 THEN if(abs(base) <= 1e-4, 0, base) END AS base_fare,
    CASE WHEN distances > 1 THEN if(abs(rate) <= 1e-4, 0, rate) END AS rate_per_km,
    CASE WHEN distances > 1 THEN if(error <= 1e-4, 0, error) END AS rmse
FROM lines
