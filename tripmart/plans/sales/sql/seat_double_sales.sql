-- The seats with several live tickets.
-- uses: distinct_tickets
SELECT empresa, servico, origem, datahoraviagem, poltrona, count(DISTINCT transacaoid) AS tickets,
    min(transacaoid) AS first_transacaoid, max(transacaoid) AS last_transacaoid
FROM distinct_tickets t
WHERE is_sale AND empresa || servico || origem || datahoraviagem || poltrona IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM distinct_tickets later WHERE later.undoes = t.transacaoid)
GROUP BY ALL HAVING tickets > 1
