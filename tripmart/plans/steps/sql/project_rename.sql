-- The sold seats under their business names.
SELECT * FROM tickets_all AS renamed (
    id_da_venda, id_da_konduto, data_de_pagamento, data_do_cadastro, id_do_cliente,
    nome_do_cliente, documento_do_cliente, email_do_cliente, data_de_nascimento_do_cliente,
    nome_do_passageiro, plataforma_de_venda, cms_nome_do_grupo, operadora, canal,
    estado_de_origem, origem, estado_de_destino, destino, data_da_viagem, id_de_pagamento,
    meio_de_pagamento, metodo_de_pagamento, bandeira, banco, seis_digitos_cartao,
    quatro_digitos_cartao, titular_do_cartao, data_de_nasc_do_titular_do_cartao,
    telefone_do_titular_do_cartao, qtd_de_parcelas
)
