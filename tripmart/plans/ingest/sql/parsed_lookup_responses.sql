-- Each departure response once, with its records and the required fields that none of them has.
SELECT *, list_sort(
    [f FOR f IN required IF NOT list_contains(flatten([json_keys(r) FOR r IN records]), f)]
) AS missing
FROM (
    SELECT * EXCLUDE (elements),
        CASE WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
             THEN elements END AS records
    FROM (
        SELECT *,
            CASE WHEN NOT json_valid(body) THEN NULL
                 WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elements
        FROM (SELECT DISTINCT * FROM availability_responses)
    )
), (
    SELECT [
        'servico', 'rutaId', 'prefixoLinha', 'marcaId', 'grupo', 'grupoOrigemId',
        'grupoDestinoId', 'saida', 'chegada', 'dataCorrida', 'dataSaida', 'poltronasLivres',
        'poltronasTotal', 'preco', 'precoOriginal', 'classe', 'empresa', 'empresaId', 'km',
        'cnpj', 'modalidadeBpe'
    ] AS required
)
