-- Each request's number of records or its failure.
-- uses: requests_with_answers
SELECT empresa_id, servico, trip_date, len(records)::INT AS record_count,
    CASE WHEN status_code IS NULL THEN 'no_answer' WHEN status_code <> 200 THEN 'refused'
         WHEN records IS NULL THEN 'unreadable' END AS failure
FROM requests_with_answers
