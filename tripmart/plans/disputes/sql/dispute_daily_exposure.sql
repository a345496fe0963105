-- Each dispute's latest notification as of each day, added up.
WITH days AS (SELECT DATE '2023-07-01' + unnest(range(290))::INT AS day),
known AS (
    SELECT day, status IN ('aberta', 'aguardando_resposta', 'em_analise') AS is_open,
        CASE WHEN regexp_full_match(trim(amount_disputed, ' '), '-?[0-9]{1,10}([.][0-9]{1,2})?')
             THEN trim(amount_disputed)::DECIMAL(18, 2) END AS amount
    FROM days
    JOIN dispute_hooks ON updated_at::DATE <= day
    WHERE order_id IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, order_id, dispute_created_at ORDER BY updated_at DESC, hook_id DESC
    ) = 1
)
SELECT day, count(*) FILTER (is_open) AS open_disputes,
    coalesce(sum(amount) FILTER (is_open), 0)::DECIMAL(28, 2) AS open_amount
FROM days LEFT JOIN known USING (day)
GROUP BY day
