-- The trips that had not left when their order's first dispute arrived.
-- uses: seats_with_attributes, sold_orders
SELECT ord_id, s.res_departure_at, rota, first_received, count(DISTINCT s.seat_name) AS passengers,
    date_sub('hour', first_received::TIMESTAMP, s.res_departure_at) AS hours_of_notice
FROM seats_with_attributes s JOIN sold_orders USING (ord_id)
WHERE s.res_departure_at > first_received
GROUP BY ALL
