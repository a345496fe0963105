-- The disputes opened within three days of payment.
SELECT DISTINCT ord_id, pay_created_at, dispute_created_at,
    date_sub('minute', pay_created_at, dispute_created_at)::INT AS minutes_to_dispute
FROM tickets_all JOIN dispute_hooks ON order_id = ord_id
WHERE dispute_created_at BETWEEN pay_created_at AND pay_created_at + INTERVAL 72 HOUR
