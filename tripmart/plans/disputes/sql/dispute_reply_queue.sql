-- The disputes that await a reply, in order.
-- uses: latest_notifications
SELECT order_id, dispute_created_at, reply_by_date, amount,
    (reply_by_date - DATE '2024-04-15')::INT AS days_left,
    CASE WHEN days_left < 0 THEN 'overdue' WHEN days_left <= 2 THEN 'urgent'
         WHEN days_left > 2 THEN 'normal' ELSE 'no_deadline' END AS urgency,
    row_number() OVER (
        ORDER BY urgency = 'overdue', reply_by_date NULLS LAST, amount DESC NULLS LAST, order_id,
            dispute_created_at NULLS LAST
    ) AS queue_position
FROM latest_notifications
WHERE status IN ('aberta', 'aguardando_resposta')
