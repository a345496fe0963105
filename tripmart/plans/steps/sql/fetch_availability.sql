-- The responses for the stored routes and the coming days.
-- uses: distinct_routes
SELECT * FROM availability_responses SEMI JOIN distinct_routes USING (origem, destino)
WHERE dia BETWEEN DATE '2024-04-03' AND DATE '2024-04-16'
