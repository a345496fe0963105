-- The known services.
SELECT servico, first(empresaid ORDER BY datacorrida NULLS LAST, empresaid NULLS LAST) AS empresaid,
    count(DISTINCT empresaid) AS carriers, min(datacorrida) AS first_day,
    max(datacorrida) AS last_day, count(DISTINCT datacorrida) AS days_run,
    last_day IS NULL OR DATE '2024-04-02' - last_day > 14 AS is_stale
FROM disponibilidade_rota
WHERE servico IS NOT NULL
GROUP BY servico
