-- The ticket responses of one trip date.
SELECT * FROM ticket_responses WHERE trip_date = DATE '2024-04-01'
