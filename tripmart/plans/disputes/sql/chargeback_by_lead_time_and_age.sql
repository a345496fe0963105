-- The dispute rate by lead time, age and trip scope, with all subtotals.
-- uses: seats_with_attributes
WITH labelled AS (
    SELECT ord_id, tipo_de_viagem AS scope, antecipacao / 3600e6 AS hours,
        (pay_created_at::DATE - cus_birthdate) / 365.25 AS years,
        CASE WHEN hours < 6 THEN 'under_6h' WHEN hours < 24 THEN 'under_24h'
             WHEN hours < 168 THEN 'under_7d' WHEN hours >= 168 THEN 'later'
             ELSE 'unknown' END AS lead,
        CASE WHEN years < 25 THEN 'under_25' WHEN years < 40 THEN 'under_40'
             WHEN years < 60 THEN 'under_60' WHEN years >= 60 THEN 'older'
             ELSE 'unknown' END AS age
    FROM seats_with_attributes
)
SELECT coalesce(lead, 'all') AS lead_band, coalesce(age, 'all') AS age_band,
    coalesce(scope, 'all') AS tipo_de_viagem, count(DISTINCT ord_id) AS orders,
    count(DISTINCT order_id) AS disputed_orders, disputed_orders / orders AS dispute_rate
FROM labelled LEFT JOIN dispute_hooks ON order_id = ord_id
GROUP BY CUBE (lead, age, scope)
HAVING count(*) > 0
