-- The distinct stored tickets with their readable values.
-- uses: stored_tickets
SELECT *, status IN ('V', 'T') AS is_sale,
    regexp_replace(transacaoidoriginal, '[.]0$', '') AS undoes,
    CASE WHEN regexp_full_match(trim(tarifa, ' '), '-?[0-9]{1,10}([.][0-9]{1,2})?')
         THEN trim(tarifa)::DECIMAL(18, 2) END AS paid,
    CASE WHEN regexp_full_match(datahoraviagem, '\d{4}-\d\d-\d\d \d\d:\d\d')
         THEN try_strptime(datahoraviagem, '%Y-%m-%d %H:%M') END AS leaves_at,
    CASE WHEN regexp_full_match(datahoravenda, '\d{4}-\d\d-\d\d \d\d:\d\d')
         THEN try_strptime(datahoravenda, '%Y-%m-%d %H:%M') END AS sold_at
FROM (SELECT DISTINCT * FROM stored_tickets)
