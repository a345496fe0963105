-- The routes of the stored tickets.
-- uses: stored_tickets
SELECT DISTINCT origem, destino FROM stored_tickets WHERE origem || destino IS NOT NULL
