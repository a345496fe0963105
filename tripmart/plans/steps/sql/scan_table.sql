-- The stored tickets.
SELECT * FROM rota
