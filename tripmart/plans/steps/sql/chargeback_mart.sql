-- The rows of the anti-fraud table.
-- uses: chargeback_mart_rebuild
SELECT * FROM chargeback_mart_rebuild
