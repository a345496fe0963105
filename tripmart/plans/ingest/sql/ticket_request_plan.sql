-- Every ticket call of two weeks.
-- uses: known_service_list
SELECT servico, trip_date, empresa_id AS empresaid, operadora,
    host || '/api-gateway/integracao/padrao/bilhete/viagem' AS url,
    json_object('servico', servico, 'data', trip_date, 'empresa', empresa_id::VARCHAR)::VARCHAR
        AS request_body
FROM (SELECT *, DATE '2024-04-01' + unnest(range(14))::INT AS trip_date FROM known_service_list)
LEFT JOIN carrier_hosts USING (empresa_id)
