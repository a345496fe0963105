-- How each kind and reason of dispute ends.
-- uses: latest_notifications
SELECT kind, reason, count(*) AS disputes, count(*) FILTER (status = 'ganha') AS won,
    count(*) FILTER (status = 'perdida') AS lost, won / nullif(won + lost, 0) AS win_rate,
    coalesce(sum(amount) FILTER (status = 'perdida'), 0)::DECIMAL(28, 2) AS amount_lost,
    median(updated_at::DATE - received_date) FILTER (status IN ('ganha', 'perdida')) AS median_days
FROM latest_notifications
GROUP BY kind, reason
