-- Whether each trip had left when its notification arrived.
-- uses: chargeback_mart_rebuild
SELECT id_da_venda AS ord_id, data_da_viagem AS res_departure_at,
    data_de_recebimento_da_disputa AS received_date, status_da_viagem
FROM chargeback_mart_rebuild
