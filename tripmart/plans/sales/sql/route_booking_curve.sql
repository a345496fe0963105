-- How far ahead each route's tickets are bought.
-- uses: distinct_tickets
SELECT origem, destino, isodow(leaves_at)::INT AS weekday,
    count(*) FILTER (lead <= 0) AS same_day, count(*) FILTER (lead = 1) AS day_before,
    count(*) FILTER (lead BETWEEN 2 AND 7) AS days_2_7,
    count(*) FILTER (lead BETWEEN 8 AND 30) AS days_8_30,
    count(*) FILTER (lead > 30) AS days_over_30,
    median(date_diff('minute', sold_at, leaves_at)) AS median_lead_minutes
FROM (SELECT *, leaves_at::DATE - sold_at::DATE AS lead FROM distinct_tickets)
WHERE is_sale AND origem IS NOT NULL AND destino IS NOT NULL AND lead IS NOT NULL
GROUP BY ALL
