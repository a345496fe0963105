-- The stored departures of one day.
SELECT * FROM disponibilidade_rota WHERE datacorrida = DATE '2024-03-21'
