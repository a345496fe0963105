-- The stored tickets with real nulls.
SELECT
    nullif(nullif(transacaoid, 'nan'), 'None') AS transacaoid,
    nullif(nullif(transacaoidoriginal, 'nan'), 'None') AS transacaoidoriginal,
    nullif(nullif(categoriaid, 'nan'), 'None') AS categoriaid,
    nullif(nullif(empresa, 'nan'), 'None') AS empresa,
    nullif(nullif(nomepassageiro, 'nan'), 'None') AS nomepassageiro,
    nullif(nullif(documentopassageiro, 'nan'), 'None') AS documentopassageiro,
    nullif(nullif(documento2passageiro, 'nan'), 'None') AS documento2passageiro,
    nullif(nullif(tipodocumentopassageiro, 'nan'), 'None') AS tipodocumentopassageiro,
    nullif(nullif(tipodocumento2passageiro, 'nan'), 'None') AS tipodocumento2passageiro,
    nullif(nullif(cpf, 'nan'), 'None') AS cpf,
    nullif(nullif(datahoravenda, 'nan'), 'None') AS datahoravenda,
    nullif(nullif(datahoraviagem, 'nan'), 'None') AS datahoraviagem,
    nullif(nullif(rutaid, 'nan'), 'None') AS rutaid,
    nullif(nullif(numeroimpresso, 'nan'), 'None') AS numeroimpresso,
    nullif(nullif(numerosistema, 'nan'), 'None') AS numerosistema,
    nullif(nullif(origem, 'nan'), 'None') AS origem,
    nullif(nullif(destino, 'nan'), 'None') AS destino,
    nullif(nullif(servico, 'nan'), 'None') AS servico,
    nullif(nullif(status, 'nan'), 'None') AS status,
    nullif(nullif(tarifa, 'nan'), 'None') AS tarifa,
    nullif(nullif(precobase, 'nan'), 'None') AS precobase,
    nullif(nullif(pedagio, 'nan'), 'None') AS pedagio,
    nullif(nullif(taxaembarque, 'nan'), 'None') AS taxaembarque,
    nullif(nullif(outros, 'nan'), 'None') AS outros,
    agenciaid,
    usuarioid,
    nullif(nullif(estacaoid, 'nan'), 'None') AS estacaoid,
    nullif(nullif(poltrona, 'nan'), 'None') AS poltrona,
    nullif(nullif(tipovenda, 'nan'), 'None') AS tipovenda,
    nullif(nullif(prefixo, 'nan'), 'None') AS prefixo,
    nullif(nullif(motivodesconto, 'nan'), 'None') AS motivodesconto,
    nullif(nullif(numerobpe, 'nan'), 'None') AS numerobpe,
    nullif(nullif(porcentagemdesconto, 'nan'), 'None') AS porcentagemdesconto,
    nullif(nullif(telefone, 'nan'), 'None') AS telefone
FROM rota
