-- The stretches of trips without a stored ticket.
WITH trips AS (
    SELECT d.servico, datacorrida, count(t.servico) > 0 AS covered
    FROM disponibilidade_rota d
    LEFT JOIN rota t ON t.servico = d.servico AND t.datahoraviagem = d.saida
    WHERE d.servico IS NOT NULL AND datacorrida <= DATE '2024-03-31'
    GROUP BY ALL
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY servico ORDER BY datacorrida)
        - row_number() OVER (PARTITION BY servico, covered ORDER BY datacorrida) AS stretch
    FROM trips
)
SELECT servico, min(datacorrida) AS first_day, max(datacorrida) AS last_day, count(*) AS trips
FROM stretches
WHERE NOT covered
GROUP BY servico, stretch
