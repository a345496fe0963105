-- Each transaction's walk back, one step at a time.
-- uses: distinct_tickets
WITH RECURSIVE transactions AS (
    SELECT transacaoid AS id, min(undoes) AS undoes
    FROM distinct_tickets WHERE transacaoid IS NOT NULL GROUP BY ALL
), walks AS (
    SELECT id AS transacaoid, [id] AS path, undoes FROM transactions
    UNION ALL
    SELECT transacaoid, list_append(path, id), t.undoes
    FROM walks JOIN transactions t ON id = walks.undoes AND NOT list_contains(path, id)
), ends AS (
    SELECT *, coalesce(list_contains(path, undoes), false) AS loops FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY transacaoid)
)
SELECT transacaoid, if(loops, NULL, path[-1]) AS root_id,
    if(loops, NULL, len(path) - 1)::INT AS depth,
    CASE WHEN loops THEN 'cycle' WHEN undoes IS NULL THEN 'complete' ELSE 'broken' END
        AS chain_state
FROM ends
