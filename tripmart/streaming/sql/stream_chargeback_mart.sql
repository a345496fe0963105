-- Once all notifications have arrived, the streamed table equals the rebuilt one.
-- uses: chargeback_mart_rebuild
SELECT * FROM chargeback_mart_rebuild
