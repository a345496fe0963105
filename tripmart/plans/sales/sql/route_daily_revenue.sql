-- Each route's sales per trip date.
-- uses: distinct_tickets
SELECT *, sum(net_fare) OVER (
    PARTITION BY origem, destino ORDER BY trip_date RANGE INTERVAL 6 DAY PRECEDING
)::DECIMAL(28, 2) AS net_fare_7d
FROM (
    SELECT origem, destino, leaves_at::DATE AS trip_date, count(*) FILTER (is_sale) AS sold,
        count(*) FILTER (status = 'C') AS cancelled,
        sum(coalesce(paid, 0) * if(is_sale, 1, -1))::DECIMAL(28, 2) AS net_fare,
        count(*) - count(paid) AS unreadable_fares
    FROM distinct_tickets
    WHERE status IN ('V', 'T', 'C') AND COLUMNS(['origem', 'destino', 'leaves_at']) IS NOT NULL
    GROUP BY ALL
)
