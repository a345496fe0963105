-- Every record of the usable ticket responses, its fields as text.
-- uses: parsed_ticket_responses
SELECT {
        'trip_date': trip_date, 'servico': servico, 'empresa_id': empresa_id,
        'fetched_at': fetched_at, 'response_id': response_id, 'position': position
    } AS source,
    record ->> 'transacaoId' AS transacaoid,
    record ->> 'transacaoIdOriginal' AS transacaoidoriginal,
    record ->> 'categoriaId' AS categoriaid,
    record ->> 'empresa' AS empresa,
    record ->> 'nomePassageiro' AS nomepassageiro,
    record ->> 'documentoPassageiro' AS documentopassageiro,
    record ->> 'documento2Passageiro' AS documento2passageiro,
    record ->> 'tipoDocumentoPassageiro' AS tipodocumentopassageiro,
    record ->> 'tipoDocumento2Passageiro' AS tipodocumento2passageiro,
    record ->> 'cpf' AS cpf,
    record ->> 'dataHoraVenda' AS datahoravenda,
    record ->> 'dataHoraViagem' AS datahoraviagem,
    record ->> 'rutaId' AS rutaid,
    record ->> 'numeroImpresso' AS numeroimpresso,
    record ->> 'numeroSistema' AS numerosistema,
    record ->> 'origem' AS origem,
    record ->> 'destino' AS destino,
    record ->> 'servico' AS servico,
    record ->> 'status' AS status,
    record ->> 'tarifa' AS tarifa,
    record ->> 'precoBase' AS precobase,
    record ->> 'pedagio' AS pedagio,
    record ->> 'taxaEmbarque' AS taxaembarque,
    record ->> 'outros' AS outros,
    record ->> 'agenciaId' AS agenciaid,
    record ->> 'usuarioId' AS usuarioid,
    record ->> 'estacaoId' AS estacaoid,
    record ->> 'poltrona' AS poltrona,
    record ->> 'tipoVenda' AS tipovenda,
    record ->> 'prefixo' AS prefixo,
    record ->> 'motivoDesconto' AS motivodesconto,
    record ->> 'numeroBpe' AS numerobpe,
    record ->> 'porcentagemDesconto' AS porcentagemdesconto,
    record ->> 'telefone' AS telefone
FROM (
    SELECT *, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS position
    FROM parsed_ticket_responses
)
