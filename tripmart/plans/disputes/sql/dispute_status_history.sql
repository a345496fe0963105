-- Each dispute's periods of one status.
WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY order_id, dispute_created_at ORDER BY updated_at, hook_id
    ) AS changed
    FROM dispute_hooks
    WHERE order_id IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY order_id, dispute_created_at ORDER BY updated_at, hook_id
    )::INT AS period_no
    FROM marked
)
SELECT order_id, dispute_created_at, period_no, status, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER periods AS valid_to,
    lead(period_no) OVER periods IS NULL AS is_current, count(*) AS deliveries
FROM numbered
GROUP BY order_id, dispute_created_at, period_no, status
WINDOW periods AS (PARTITION BY order_id, dispute_created_at ORDER BY period_no)
