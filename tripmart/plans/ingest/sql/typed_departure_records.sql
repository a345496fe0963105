-- Every record of the accepted departure responses, with typed values.
-- uses: parsed_lookup_responses
SELECT {
        'origem': origem, 'destino': destino, 'dia': dia,
        'fetched_at': fetched_at, 'response_id': response_id, 'position': position
    } AS source,
    record ->> 'servico' AS servico,
    TRY_CAST(regexp_extract(record ->> 'rutaId', '^[+-]?\d+$') AS BIGINT) AS rutaid,
    record ->> 'prefixoLinha' AS prefixolinha,
    TRY_CAST(regexp_extract(record ->> 'marcaId', '^[+-]?\d+$') AS BIGINT) AS marcaid,
    record ->> 'grupo' AS grupo,
    TRY_CAST(regexp_extract(record ->> 'grupoOrigemId', '^[+-]?\d+$') AS BIGINT) AS grupoorigemid,
    TRY_CAST(regexp_extract(record ->> 'grupoDestinoId', '^[+-]?\d+$') AS BIGINT) AS grupodestinoid,
    record ->> 'saida' AS saida,
    record ->> 'chegada' AS chegada,
    TRY_CAST(regexp_extract(record ->> 'dataCorrida', '^\d{4}-\d\d-\d\d$') AS DATE) AS datacorrida,
    TRY_CAST(regexp_extract(record ->> 'dataSaida', '^\d{4}-\d\d-\d\d$') AS DATE) AS datasaida,
    TRY_CAST(regexp_extract(record ->> 'poltronasLivres', '^[+-]?\d+$') AS INT) AS poltronaslivres,
    TRY_CAST(regexp_extract(record ->> 'poltronasTotal', '^[+-]?\d+$') AS INT) AS poltronastotal,
    TRY_CAST(
        regexp_extract(record ->> 'preco', '^ *[+-]?[\d.]+([eE][+-]?\d\d?)? *$') AS DOUBLE
    ) AS preco,
    TRY_CAST(
        regexp_extract(record ->> 'precoOriginal', '^ *[+-]?[\d.]+([eE][+-]?\d\d?)? *$') AS DOUBLE
    ) AS precooriginal,
    record ->> 'classe' AS classe,
    record ->> 'empresa' AS empresa,
    TRY_CAST(regexp_extract(record ->> 'empresaId', '^[+-]?\d+$') AS BIGINT) AS empresaid,
    TRY_CAST(regexp_extract(record ->> 'km', '^ *[+-]?[\d.]+([eE][+-]?\d\d?)? *$') AS DOUBLE) AS km,
    record ->> 'cnpj' AS cnpj,
    record ->> 'modalidadeBpe' AS modalidadebpe
FROM (
    SELECT *, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS position
    FROM parsed_lookup_responses
    WHERE len(missing) = 0
)
