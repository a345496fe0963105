-- The sold seats with the anti-fraud attributes that need no notification.
SELECT *,
    epoch_us(cus_birthdate::TIMESTAMP) - epoch_us(pay_created_at) AS idade_titular,
    ori_name || ' - ' || des_name AS rota,
    if(try(ori_state LIKE des_state ESCAPE '\'), 'estadual', 'interestadual') AS tipo_de_viagem,
    epoch_us(res_departure_at) - epoch_us(pay_created_at) AS antecipacao
FROM tickets_all
