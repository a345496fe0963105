-- The stored tickets as text.
SELECT COLUMNS(*)::VARCHAR FROM rota
