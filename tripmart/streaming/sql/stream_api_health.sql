-- Each operator's calls per quarter hour.
SELECT operadora, time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start, count(*) AS calls,
    count(*) FILTER (status_code = 200) AS ok_calls,
    count(*) FILTER (status_code = 429) AS rate_limited,
    count(*) FILTER (status_code IS NULL) AS no_answer,
    calls - ok_calls - rate_limited - no_answer AS other_failures,
    max(elapsed_ms) AS max_elapsed_ms, calls >= 5 AND 4 * (calls - ok_calls) > calls AS is_alert
FROM (SELECT DISTINCT * FROM ticket_responses) LEFT JOIN carrier_hosts USING (empresa_id)
GROUP BY operadora, window_start
