-- Each departure against all that leave its destination.
WITH trips AS (
    SELECT DISTINCT servico, grupoorigemid, grupodestinoid, saida, chegada,
        try_strptime(saida, '%Y-%m-%d %H:%M') AS leaves,
        try_strptime(chegada, '%Y-%m-%d %H:%M') AS arrives
    FROM disponibilidade_rota
    WHERE regexp_full_match(COLUMNS(['saida', 'chegada']), '\d{4}-\d\d-\d\d \d\d:\d\d')
), known AS (
    SELECT * FROM trips WHERE COLUMNS(*) IS NOT NULL
)
SELECT a.servico, a.grupoorigemid, a.grupodestinoid, a.saida, a.chegada,
    count(b.servico) AS connections,
    first(b.servico ORDER BY b.saida, b.servico, b.grupodestinoid) AS next_servico,
    first(b.grupodestinoid ORDER BY b.saida, b.servico, b.grupodestinoid) AS next_destino,
    min(date_diff('minute', a.arrives, b.leaves))::INT AS wait_minutes
FROM known a
LEFT JOIN known b
    ON b.grupoorigemid = a.grupodestinoid AND b.grupodestinoid <> a.grupoorigemid
    AND b.leaves BETWEEN a.arrives + INTERVAL 30 MINUTE AND a.arrives + INTERVAL 240 MINUTE
GROUP BY ALL
