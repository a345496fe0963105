-- The address and body of each logged request.
SELECT empresa_id, servico, trip_date, operadora,
    host || '/api-gateway/integracao/padrao/bilhete/viagem' AS url,
    json_object('servico', servico, 'data', trip_date, 'empresa', empresa_id::VARCHAR)::VARCHAR
        AS request_body
FROM (SELECT DISTINCT empresa_id, servico, trip_date FROM ticket_responses)
LEFT JOIN carrier_hosts USING (empresa_id)
