-- The anti-fraud table: the distinct notified seats under their business names.
-- uses: notified_seats
SELECT DISTINCT
    ord_id AS id_da_venda,
    ord_public_id AS id_da_konduto,
    pay_created_at AS data_de_pagamento,
    valor_do_cbk,
    cus_created_at AS data_do_cadastro,
    cus_id AS id_do_cliente,
    cus_name AS nome_do_cliente,
    cus_cpf AS documento_do_cliente,
    cus_email AS email_do_cliente,
    cus_birthdate AS data_de_nascimento_do_cliente,
    idade_titular,
    seat_name AS nome_do_passageiro,
    sales_platform_group AS plataforma_de_venda,
    cms_name AS cms_nome_do_grupo,
    ope_name AS operadora,
    channel AS canal,
    ori_state AS estado_de_origem,
    ori_name AS origem,
    des_state AS estado_de_destino,
    des_name AS destino,
    rota,
    res_departure_at AS data_da_viagem,
    gateway_id AS id_de_pagamento,
    gateway_payment AS meio_de_pagamento,
    pay_payment_method AS metodo_de_pagamento,
    pay_card_type AS bandeira,
    pay_issuing_bank AS banco,
    pay_bin AS seis_digitos_cartao,
    pay_last_4 AS quatro_digitos_cartao,
    pay_card_holder_name AS titular_do_cartao,
    pay_holder_birthdate AS data_de_nasc_do_titular_do_cartao,
    pay_holder_phone AS telefone_do_titular_do_cartao,
    pay_installments AS qtd_de_parcelas,
    tipo_de_viagem,
    antecipacao,
    dispute_created_at AS data_da_disputa,
    kind AS tipo_de_disputa,
    status AS status_da_disputa,
    reason AS motivo_da_disputa,
    received_date AS data_de_recebimento_da_disputa,
    reply_by_date AS disputar_ate,
    prazo_de_disputa,
    maturacao_de_cbk,
    status_da_viagem,
    updated_at AS ultima_atualizacao
FROM notified_seats
