-- Each notified order's way into the anti-fraud table.
-- uses: chargeback_mart_rebuild
WITH notified AS (
    SELECT order_id, count(*) AS notifications,
        (SELECT count(*) FROM tickets_all WHERE ord_id = order_id) AS ticket_rows
    FROM dispute_hooks
    GROUP BY order_id
)
SELECT order_id,
    CASE WHEN order_id IS NULL THEN 'no_order_id'
         WHEN ticket_rows = 0 THEN 'unknown_order'
         ELSE 'matched' END AS verdict,
    notifications, ticket_rows, notifications * ticket_rows AS joined_rows,
    count(id_da_venda) AS mart_rows, sum(valor_do_cbk) AS mart_amount,
    max(valor_do_cbk) AS largest_amount
FROM notified LEFT JOIN chargeback_mart_rebuild ON id_da_venda = order_id
GROUP BY ALL
