-- A profile of every column of the sold seats.
WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS copies,
        count(DISTINCT value) OVER (PARTITION BY column_name, owner) AS values_in_order
    FROM (SELECT ord_id AS owner, COLUMNS(*)::VARCHAR FROM tickets_all)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (owner))))
)
SELECT column_name, count(owner) - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values, coalesce(max(copies), 0) AS top_value_rows,
    count(DISTINCT owner) FILTER (values_in_order > 1) AS varying_orders,
    max(length(value)::INT) FILTER (column_type = 'VARCHAR') AS longest
FROM (DESCRIBE tickets_all) LEFT JOIN cells USING (column_name)
GROUP BY column_name
