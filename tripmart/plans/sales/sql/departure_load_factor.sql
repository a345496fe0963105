-- Tickets against seats for every departure of either table.
-- uses: distinct_tickets
WITH offers AS (
    SELECT servico, grupoorigemid::VARCHAR AS origem, grupodestinoid::VARCHAR AS destino, saida,
        max(poltronastotal) FILTER (poltronastotal > 0) AS seats,
        min(poltronaslivres) FILTER (poltronaslivres >= 0) AS free_seats, count(*) AS listed
    FROM disponibilidade_rota
    GROUP BY ALL
), tickets AS (
    SELECT servico, origem, destino, datahoraviagem AS saida, sum(if(is_sale, 1, -1)) AS net
    FROM distinct_tickets
    WHERE status IN ('V', 'T', 'C')
    GROUP BY ALL
)
SELECT servico, origem, destino, saida,
    CASE WHEN net IS NULL THEN 'offers' WHEN listed IS NULL THEN 'tickets' ELSE 'both' END
        AS found_in,
    seats, free_seats, coalesce(net, 0)::BIGINT AS net_tickets, net_tickets / seats AS load_factor
FROM offers FULL JOIN tickets USING (servico, origem, destino, saida)
WHERE servico || origem || destino || saida IS NOT NULL
