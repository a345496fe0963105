-- Each notification's amount as a float.
-- uses: readable_notifications
SELECT hook_id, h.amount_disputed, valor_do_cbk
FROM dispute_hooks h LEFT JOIN readable_notifications USING (hook_id)
