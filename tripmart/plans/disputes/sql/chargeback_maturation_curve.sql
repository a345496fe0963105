-- Each month's dispute rate within each horizon.
-- uses: sold_orders
SELECT date_trunc('month', pay_day)::DATE AS pay_month, horizon_days,
    count(*) FILTER (pay_day + horizon_days <= DATE '2024-04-15') AS mature_orders,
    count(*) FILTER (
        pay_day + horizon_days <= DATE '2024-04-15' AND first_received - pay_day <= horizon_days
    ) AS disputed_orders,
    disputed_orders / nullif(mature_orders, 0) AS dispute_rate
FROM (
    SELECT *, pay_created_at::DATE AS pay_day, unnest([7, 15, 30, 60, 90, 120, 180]) AS horizon_days
    FROM sold_orders
    WHERE pay_created_at IS NOT NULL
)
GROUP BY pay_month, horizon_days
