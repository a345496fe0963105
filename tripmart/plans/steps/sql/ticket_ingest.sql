-- The routes of one day's tickets.
-- uses: ticket_ingest_daily
SELECT DISTINCT origem, destino FROM ticket_ingest_daily WHERE origem || destino IS NOT NULL
