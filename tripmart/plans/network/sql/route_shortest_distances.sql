-- The distances and numbers of legs from the hub, improved until nothing changes.
WITH RECURSIVE legs AS (
    SELECT grupoorigemid AS tail, grupodestinoid AS head, min(km) AS km
    FROM disponibilidade_rota
    WHERE grupoorigemid <> grupodestinoid AND isfinite(km) AND km > 0
    GROUP BY ALL
), best (place_id, start_id, shortest_km, fewest_legs) USING KEY (place_id) AS (
    (SELECT tail, tail, 0::DOUBLE, 0 FROM legs GROUP BY tail ORDER BY count(*) DESC, tail LIMIT 1)
    UNION ALL
    SELECT head, min(b.start_id), min(least(b.shortest_km + km, known.shortest_km)),
        min(least(b.fewest_legs + 1, known.fewest_legs))
    FROM best b
    JOIN legs ON tail = b.place_id
    LEFT JOIN recurring.best known ON known.place_id = head
    WHERE known.place_id IS NULL OR b.shortest_km + km < known.shortest_km
    GROUP BY head
)
SELECT * FROM best
