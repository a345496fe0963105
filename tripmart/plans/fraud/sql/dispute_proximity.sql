-- A breadth-first search from the accounts with a lost chargeback.
-- uses: linked_accounts
WITH RECURSIVE reached (cus_id, hops, nearest_source) USING KEY (cus_id) AS (
    SELECT DISTINCT cus_id, 0, cus_id
    FROM tickets_all JOIN dispute_hooks ON order_id = ord_id
    WHERE kind = 'chargeback' AND status = 'perdida' AND cus_id IS NOT NULL
    UNION ALL
    SELECT linked, min(hops) + 1, min(nearest_source)
    FROM reached JOIN linked_accounts USING (cus_id)
    WHERE linked NOT IN (SELECT cus_id FROM recurring.reached)
    GROUP BY linked
)
SELECT * FROM reached
