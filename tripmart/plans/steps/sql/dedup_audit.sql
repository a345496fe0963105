-- The counts around that deduplication.
-- uses: answered_ticket_records, dedup_tickets
SELECT (SELECT count(*) FROM answered_ticket_records) AS records_read,
    (SELECT count(*) FROM answered_ticket_records) - count(*) AS records_removed,
    count(*) AS records_kept
FROM dedup_tickets
