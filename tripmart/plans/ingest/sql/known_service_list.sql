-- Each service with the carrier of its earliest departure.
SELECT servico, empresaid AS empresa_id
FROM disponibilidade_rota
WHERE servico IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY servico ORDER BY datacorrida NULLS LAST, empresaid NULLS LAST
) = 1
