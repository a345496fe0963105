-- One run date's calls with their recorded answers, without the clock times and error texts.
-- uses: earliest_ticket_responses, ticket_ingest_all_operators
WITH ticket_calls AS (
    SELECT DISTINCT operadora, empresa_id, servico, DATE '2024-04-01' AS trip_date, host
    FROM disponibilidade_rota JOIN carrier_hosts ON empresa_id = empresaid
    WHERE servico IS NOT NULL
), lookup_calls AS (
    SELECT DISTINCT operadora, origem, destino, DATE '2024-04-03' AS dia, lookup_url
    FROM ticket_ingest_all_operators JOIN operator_interfaces USING (operadora)
    WHERE origem IS NOT NULL AND destino IS NOT NULL
), looked_up AS (
    SELECT *, 200 AS status_code FROM availability_responses
    WHERE fetched_at::DATE = DATE '2024-04-02'
    QUALIFY row_number() OVER (
        PARTITION BY origem, destino, dia ORDER BY fetched_at, response_id
    ) = 1
)
SELECT 'tickets' AS interface, operadora, empresa_id, servico, NULL::VARCHAR AS origem,
    NULL::VARCHAR AS destino, trip_date AS dia, 1 AS attempt,
    host || '/api-gateway/integracao/padrao/bilhete/viagem' AS url,
    json_object('servico', servico, 'data', trip_date, 'empresa', empresa_id::VARCHAR)::VARCHAR
        AS request_body,
    status_code, CASE WHEN status_code IS NOT NULL THEN body END AS body
FROM ticket_calls LEFT JOIN earliest_ticket_responses USING (empresa_id, servico, trip_date)
UNION ALL
SELECT 'departures', operadora, NULL, NULL, origem, destino, dia, 1, lookup_url,
    json_object('origem', origem, 'destino', destino, 'data', dia)::VARCHAR, status_code, body
FROM lookup_calls LEFT JOIN looked_up USING (origem, destino, dia)
