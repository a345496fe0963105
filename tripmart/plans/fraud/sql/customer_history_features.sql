-- Each order against its customer's earlier orders.
-- uses: sold_orders
SELECT a.ord_id, a.cus_id, count(b.ord_id) AS prior_orders,
    min(date_sub('second', b.pay_created_at, a.pay_created_at)) AS seconds_since_previous,
    count(*) FILTER (b.first_received < a.pay_created_at::DATE) AS prior_disputed_orders,
    (a.pay_created_at::DATE - a.cus_created_at::DATE)::INT AS account_age_days
FROM sold_orders a
LEFT JOIN sold_orders b ON b.cus_id = a.cus_id AND b.pay_created_at < a.pay_created_at
WHERE a.cus_id IS NOT NULL AND a.pay_created_at IS NOT NULL
GROUP BY ALL
