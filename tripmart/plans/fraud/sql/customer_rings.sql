-- Each account's least reachable account, passed along the links until nothing changes.
-- uses: linked_accounts
WITH RECURSIVE rings (cus_id, ring_id) USING KEY (cus_id) AS (
    SELECT DISTINCT cus_id, cus_id FROM tickets_all WHERE cus_id IS NOT NULL
    UNION ALL
    SELECT linked, min(r.ring_id)
    FROM rings r
    JOIN linked_accounts l ON l.cus_id = r.cus_id
    JOIN recurring.rings known ON known.cus_id = linked AND r.ring_id < known.ring_id
    GROUP BY linked
), disputed AS (
    SELECT DISTINCT cus_id AS account FROM tickets_all JOIN dispute_hooks ON order_id = ord_id
)
SELECT cus_id, ring_id, count(*) OVER ring AS ring_accounts,
    count(account) OVER ring AS ring_disputed_accounts
FROM rings LEFT JOIN disputed ON account = cus_id
WINDOW ring AS (PARTITION BY ring_id)
