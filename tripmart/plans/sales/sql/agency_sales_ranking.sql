-- Each carrier's agencies by fare revenue.
-- uses: distinct_tickets
SELECT *, rank() OVER (PARTITION BY empresa ORDER BY fare DESC)::INT AS agency_rank,
    fare::DOUBLE / nullif(sum(fare) OVER (PARTITION BY empresa), 0)::DOUBLE AS fare_share
FROM (
    SELECT empresa, agenciaid, count(*) AS tickets,
        count(*) FILTER (
            regexp_full_match(trim(porcentagemdesconto, ' '), '[0-9]{1,10}([.][0-9]{1,2})?')
            AND TRY_CAST(porcentagemdesconto AS DOUBLE) > 0
        ) AS discounted_tickets,
        sum(coalesce(paid, 0))::DECIMAL(28, 2) AS fare
    FROM distinct_tickets
    WHERE is_sale AND empresa IS NOT NULL
    GROUP BY ALL
)
