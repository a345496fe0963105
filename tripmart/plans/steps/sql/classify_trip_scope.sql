-- Whether each seat's trip stays within one state.
-- uses: seats_with_attributes
SELECT ord_id, ori_state, des_state, tipo_de_viagem FROM seats_with_attributes
