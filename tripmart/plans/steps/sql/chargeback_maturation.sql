-- From each payment to its notification's arrival.
-- uses: chargeback_mart_rebuild
SELECT id_da_venda AS ord_id, data_de_pagamento AS pay_created_at,
    data_de_recebimento_da_disputa AS received_date, maturacao_de_cbk
FROM chargeback_mart_rebuild
