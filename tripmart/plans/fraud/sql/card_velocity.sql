-- Each card order against all orders of its card.
-- uses: sold_orders
SELECT a.ord_id,
    count(*) FILTER (b.pay_created_at > a.pay_created_at - INTERVAL 1 HOUR) AS orders_1h,
    count(*) FILTER (b.pay_created_at > a.pay_created_at - INTERVAL 24 HOUR) AS orders_24h,
    count(*) FILTER (b.pay_created_at > a.pay_created_at - INTERVAL 168 HOUR) AS orders_7d,
    count(DISTINCT b.cus_id) AS accounts_so_far
FROM sold_orders a JOIN sold_orders b USING (pay_bin, pay_last_4, pay_holder_birthdate)
WHERE b.pay_created_at <= a.pay_created_at
GROUP BY a.ord_id
