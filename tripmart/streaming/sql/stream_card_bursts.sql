-- Each card's bursts of orders.
WITH payments AS (
    SELECT *, pay_created_at > lag(pay_created_at) OVER (
        PARTITION BY pay_bin, pay_last_4, pay_holder_birthdate ORDER BY pay_created_at
    ) + INTERVAL 30 MINUTE AS after_gap
    FROM tickets_all
    WHERE COLUMNS(['pay_bin', 'pay_last_4', 'pay_holder_birthdate', 'pay_created_at']) IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY pay_bin, pay_last_4, pay_holder_birthdate ORDER BY pay_created_at
    ) AS burst
    FROM payments
)
SELECT pay_bin, pay_last_4, pay_holder_birthdate, min(pay_created_at) AS burst_start,
    max(pay_created_at) AS burst_end, count(DISTINCT ord_id) AS orders,
    count(DISTINCT cus_id) AS accounts
FROM numbered
GROUP BY pay_bin, pay_last_4, pay_holder_birthdate, burst
HAVING count(DISTINCT ord_id) > 1
