-- The stored tickets followed by the fetched ones.
-- uses: dedup_tickets
SELECT * FROM rota UNION ALL SELECT * FROM dedup_tickets
