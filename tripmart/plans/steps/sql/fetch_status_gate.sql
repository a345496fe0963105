-- The answers with status 200.
-- uses: fetch_tickets
SELECT * FROM fetch_tickets WHERE status_code = 200
