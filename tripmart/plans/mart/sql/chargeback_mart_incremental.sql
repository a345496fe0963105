-- After its last load, the merged table equals the rebuilt one.
-- uses: chargeback_mart_rebuild
SELECT * FROM chargeback_mart_rebuild
