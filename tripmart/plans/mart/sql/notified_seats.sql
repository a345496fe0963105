-- Every seat row with every readable notification of its order, and all derived attributes.
-- uses: seats_with_attributes, readable_notifications
SELECT *,
    date_diff('day', received_date, reply_by_date)::INT AS prazo_de_disputa,
    epoch_us(received_date::TIMESTAMP) - epoch_us(pay_created_at) AS maturacao_de_cbk,
    if(res_departure_at > received_date, 'nao finalizada', 'finalizada') AS status_da_viagem
FROM seats_with_attributes JOIN readable_notifications ON ord_id = order_id
