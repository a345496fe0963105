-- The distinct pairs of a seat and a readable notification.
-- uses: readable_notifications
SELECT DISTINCT * EXCLUDE (hook_id, order_id, amount_disputed)
FROM tickets_all JOIN readable_notifications ON ord_id = order_id
