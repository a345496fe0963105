-- The counts of the run of 2024-04-02.
-- uses: skip_failed_requests, ticket_ingest, availability_ingest_daily
SELECT DATE '2024-04-02' AS run_date, count(*) AS services_requested,
    count(failure) AS requests_failed, coalesce(sum(record_count), 0)::BIGINT AS records_read,
    (SELECT count(*) FROM ticket_ingest_daily) AS tickets_appended,
    (SELECT count(*) FROM ticket_ingest) AS pairs,
    (SELECT count(*) FROM availability_ingest_daily) AS departures_appended
FROM skip_failed_requests
WHERE trip_date = DATE '2024-04-01'
