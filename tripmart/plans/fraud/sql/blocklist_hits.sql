-- The orders paid with an identifier that a chargeback had exposed.
-- uses: seat_identifiers, sold_orders
WITH blocklist AS (
    SELECT identifier_type, identifier, min(received_date) AS since
    FROM seat_identifiers JOIN dispute_hooks ON order_id = ord_id AND kind = 'chargeback'
    GROUP BY ALL
)
SELECT ord_id, identifier_type, min(since) AS blocked_since, was_disputed
FROM seat_identifiers
JOIN blocklist USING (identifier_type, identifier)
JOIN sold_orders USING (ord_id)
WHERE pay_created_at::DATE > since
GROUP BY ALL
