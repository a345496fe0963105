-- One row per dispute.
-- uses: latest_notifications
SELECT l.order_id, l.dispute_created_at, l.hook_id, l.kind, l.status, l.reason, l.reply_by_date,
    l.updated_at, l.amount, min(h.received_date) AS first_received, count(*) AS deliveries,
    count(DISTINCT (
        h.amount_disputed, h.kind, h.status, h.reason, h.received_date, h.reply_by_date,
        h.updated_at
    )) AS versions
FROM latest_notifications l
JOIN dispute_hooks h
    ON h.order_id = l.order_id AND h.dispute_created_at IS NOT DISTINCT FROM l.dispute_created_at
GROUP BY ALL
