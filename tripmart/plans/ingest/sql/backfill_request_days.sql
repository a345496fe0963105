-- The days that each staff request asks for.
WITH typed AS (
    SELECT *, data_inicio IS NULL AND data_fim IS NULL AS no_dates,
        CASE WHEN regexp_full_match(data_inicio, '\d{4}-\d\d?-\d\d?') AND data_inicio >= '0001'
             THEN TRY_CAST(data_inicio AS DATE) END AS first_day,
        CASE WHEN regexp_full_match(data_fim, '\d{4}-\d\d?-\d\d?') AND data_fim >= '0001'
             THEN TRY_CAST(data_fim AS DATE) END AS last_day
    FROM backfill_requests
)
SELECT request_id, (requested_at::DATE - 1)::VARCHAR AS dia, 'default' AS source, empresa_id,
    servico
FROM typed WHERE no_dates
UNION ALL
SELECT request_id, (first_day + unnest(range(last_day - first_day + 1))::INT)::VARCHAR, 'range',
    empresa_id, servico
FROM typed WHERE first_day <= last_day
UNION ALL
SELECT request_id, NULL, 'unreadable', empresa_id, servico
FROM typed WHERE NOT no_dates AND (first_day IS NULL OR last_day IS NULL)
