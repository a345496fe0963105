-- The monthly dispute rate of each segment.
-- uses: sold_orders
SELECT date_trunc('month', pay_created_at)::DATE AS pay_month, dimension, segment,
    count(*) AS orders, count(*) FILTER (was_disputed) AS disputed_orders,
    count(*) FILTER (charged_back) AS chargeback_orders, avg(was_disputed::INT) AS dispute_rate
FROM (SELECT *, NULL::VARCHAR AS "all" FROM sold_orders)
UNPIVOT INCLUDE NULLS (segment FOR dimension IN (
    sales_platform_group, channel, ope_name, pay_payment_method, pay_card_type, pay_issuing_bank,
    "all"
))
GROUP BY ALL
