-- Each order's card holder against its customer and passengers.
WITH tidy AS (
    SELECT ord_id, nullif(trim(regexp_replace(
        upper(strip_accents(COLUMNS(['pay_card_holder_name', 'cus_name', 'seat_name']))),
        '[^A-Z]+', ' ', 'g'
    )), '')
    FROM tickets_all
), payers AS (
    SELECT ord_id, min(pay_card_holder_name) AS holder, min(cus_name) AS customer
    FROM tidy GROUP BY ord_id HAVING holder IS NOT NULL
)
SELECT ord_id, min(levenshtein(holder, customer))::INT AS customer_distance,
    min(levenshtein(holder, seat_name))::INT AS passenger_distance,
    (customer_distance <= 2 OR passenger_distance <= 2) IS NOT TRUE AS is_third_party
FROM payers JOIN tidy USING (ord_id)
GROUP BY ord_id
