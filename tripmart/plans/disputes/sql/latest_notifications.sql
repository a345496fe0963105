-- Each dispute's latest notification.
SELECT *,
    CASE WHEN regexp_full_match(trim(amount_disputed, ' '), '-?[0-9]{1,10}([.][0-9]{1,2})?')
         THEN trim(amount_disputed)::DECIMAL(18, 2) END AS amount
FROM dispute_hooks
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, dispute_created_at ORDER BY updated_at DESC NULLS LAST, hook_id DESC
) = 1
