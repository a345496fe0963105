-- Each dispute's final state.
-- uses: latest_notifications
SELECT l.order_id, l.dispute_created_at, l.hook_id, l.status, l.updated_at, count(*) AS deliveries,
    decided_at,
    count(*) FILTER (
        h.status IN ('aberta', 'aguardando_resposta', 'em_analise') AND h.updated_at > decided_at
    ) > 0 AS was_reopened
FROM latest_notifications l
JOIN (
    SELECT *, min(updated_at) FILTER (status IN ('ganha', 'perdida', 'cancelada'))
        OVER (PARTITION BY order_id, dispute_created_at) AS decided_at
    FROM dispute_hooks
) h ON h.order_id = l.order_id AND h.dispute_created_at IS NOT DISTINCT FROM l.dispute_created_at
GROUP BY ALL
