-- How often each field is present, null and absent on each run date.
-- uses: parsed_ticket_responses
WITH found AS (
    SELECT fetched_at::DATE AS run_date, unnest(records) AS record FROM parsed_ticket_responses
), expected AS (
    SELECT unnest([
        'transacaoId', 'transacaoIdOriginal', 'categoriaId', 'empresa', 'nomePassageiro',
        'documentoPassageiro', 'documento2Passageiro', 'tipoDocumentoPassageiro',
        'tipoDocumento2Passageiro', 'cpf', 'dataHoraVenda', 'dataHoraViagem', 'rutaId',
        'numeroImpresso', 'numeroSistema', 'origem', 'destino', 'servico', 'status', 'tarifa',
        'precoBase', 'pedagio', 'taxaEmbarque', 'outros', 'agenciaId', 'usuarioId', 'estacaoId',
        'poltrona', 'tipoVenda', 'prefixo', 'motivoDesconto', 'numeroBpe',
        'porcentagemDesconto', 'telefone'
    ]) AS field_name
), fields AS (
    SELECT run_date, unnest(json_keys(record)) AS field_name FROM found
    UNION SELECT run_date, field_name FROM found, expected
)
SELECT run_date, field_name, field_name IN (SELECT * FROM expected) AS is_expected,
    count(kind) AS present_records, count(*) FILTER (kind = 'NULL') AS null_records,
    count(*) - count(kind) AS absent_records
FROM (
    SELECT *, json_type(record, '/' || field_name) AS kind FROM fields JOIN found USING (run_date)
)
GROUP BY run_date, field_name
