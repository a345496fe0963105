-- The disputed payments with their amounts as floats.
-- uses: readable_notifications
SELECT ord_id, pay_created_at, min(valor_do_cbk) AS valor_do_cbk, h.dispute_created_at
FROM tickets_all
JOIN dispute_hooks h ON ord_id = h.order_id
LEFT JOIN readable_notifications USING (hook_id)
GROUP BY ord_id, pay_created_at, h.amount_disputed, h.dispute_created_at
