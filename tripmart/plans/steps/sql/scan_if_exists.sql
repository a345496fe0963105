-- The sizes of the warehouse tables; the folder has no anti-fraud table.
SELECT 'rota' AS table_name, count(*) AS row_count FROM rota
UNION ALL SELECT 'disponibilidade_rota', count(*) FROM disponibilidade_rota
UNION ALL SELECT 'base_main', NULL
