-- Each operator's five routes with the most disputed money.
-- uses: latest_notifications, seats_with_attributes
WITH first_legs AS (
    SELECT * FROM seats_with_attributes
    WHERE ope_name IS NOT NULL AND rota IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ord_id ORDER BY res_departure_at NULLS LAST, ope_name, ori_name, des_name
    ) = 1
), routes AS (
    SELECT ope_name, rota, count(*) AS disputes, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS amount
    FROM latest_notifications JOIN first_legs ON ord_id = order_id
    GROUP BY ALL
)
SELECT ope_name, rank() OVER (PARTITION BY ope_name ORDER BY amount DESC, rota)::INT AS route_rank,
    rota, disputes, amount
FROM routes
QUALIFY route_rank <= 5
