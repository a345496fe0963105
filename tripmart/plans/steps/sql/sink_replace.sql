-- The distinct readable notifications.
-- uses: readable_notifications
SELECT DISTINCT order_id AS ord_id, * EXCLUDE (hook_id, order_id, amount_disputed)
FROM readable_notifications
WHERE order_id IS NOT NULL
