-- Every pair of accounts that share an identifier.
-- uses: seat_identifiers
SELECT DISTINCT a.cus_id, b.cus_id AS linked
FROM (SELECT DISTINCT * EXCLUDE (ord_id) FROM seat_identifiers) a
JOIN (SELECT DISTINCT * EXCLUDE (ord_id) FROM seat_identifiers) b
    USING (identifier_type, identifier)
WHERE a.cus_id <> b.cus_id
