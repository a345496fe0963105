-- Each request with its earliest response and its records.
-- uses: cross_keys_days, earliest_ticket_responses
SELECT * FROM cross_keys_days
LEFT JOIN earliest_ticket_responses USING (empresa_id, servico, trip_date)
