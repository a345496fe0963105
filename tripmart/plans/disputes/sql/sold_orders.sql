-- One row per order, with each column's least value and what is known of its disputes.
SELECT *,
    EXISTS (SELECT 1 FROM dispute_hooks WHERE order_id = ord_id) AS was_disputed,
    EXISTS (SELECT 1 FROM dispute_hooks WHERE order_id = ord_id AND kind = 'chargeback')
        AS charged_back,
    (SELECT min(received_date) FROM dispute_hooks WHERE order_id = ord_id) AS first_received
FROM (SELECT ord_id, min(COLUMNS(* EXCLUDE (ord_id))) FROM tickets_all GROUP BY ord_id)
