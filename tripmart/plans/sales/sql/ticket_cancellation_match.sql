-- Each cancellation against the sale that it cancels.
-- uses: distinct_tickets
SELECT c.transacaoid, original_id, refund, max(sale.paid) AS original_fare,
    CASE WHEN count(sale.transacaoid) = 0 THEN 'no_original'
         WHEN refund IS NULL OR original_fare IS NULL THEN 'unknown_fare'
         WHEN refund = original_fare THEN 'same_fare'
         ELSE 'other_fare' END AS verdict
FROM (
    SELECT transacaoid, min(undoes) AS original_id, max(paid) AS refund
    FROM distinct_tickets
    WHERE status = 'C' AND transacaoid IS NOT NULL
    GROUP BY transacaoid
) c
LEFT JOIN distinct_tickets sale ON sale.is_sale AND sale.transacaoid = original_id
GROUP BY c.transacaoid, original_id, refund
