-- What the lookups found for each route ever sold and each coming day.
-- uses: stored_tickets, parsed_lookup_responses
SELECT origem, destino, dia, count(response_id) AS responses,
    coalesce(sum(len(r.records)), 0)::BIGINT AS records,
    CASE WHEN responses = 0 THEN 'not_asked'
         WHEN sum(len(r.records)) > 0 THEN 'offered'
         ELSE 'nothing_found' END AS verdict
FROM (
    SELECT DISTINCT origem, destino, DATE '2024-04-03' + unnest(range(14))::INT AS dia
    FROM stored_tickets
    WHERE origem IS NOT NULL AND destino IS NOT NULL
)
LEFT JOIN parsed_lookup_responses r USING (origem, destino, dia)
GROUP BY origem, destino, dia
