-- From each payment to its departure.
-- uses: seats_with_attributes
SELECT ord_id, pay_created_at, res_departure_at, antecipacao FROM seats_with_attributes
