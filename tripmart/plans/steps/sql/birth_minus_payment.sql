-- From each payment back to the customer's birth.
-- uses: seats_with_attributes
SELECT ord_id, cus_birthdate, pay_created_at, idade_titular FROM seats_with_attributes
