-- Each seat's route label.
-- uses: seats_with_attributes
SELECT ord_id, ori_name, des_name, rota FROM seats_with_attributes
