-- What deduplication does on each trip date.
-- uses: answered_ticket_records, earliest_ticket_responses
WITH tickets AS (
    SELECT source.trip_date, count(*) AS copies, count(DISTINCT tarifa) AS fares
    FROM answered_ticket_records
    GROUP BY source.trip_date, empresa, nomepassageiro, documentopassageiro, datahoravenda,
             origem, destino, servico, status, poltrona, numerobpe
)
SELECT trip_date, requests, coalesce(sum(copies), 0)::BIGINT AS records_read,
    coalesce(sum(copies - 1), 0)::BIGINT AS records_removed, count(copies) AS records_kept,
    count(*) FILTER (fares > 1) AS fare_conflicts
FROM (SELECT trip_date, count(*) AS requests FROM earliest_ticket_responses GROUP BY trip_date)
LEFT JOIN tickets USING (trip_date)
GROUP BY trip_date, requests
