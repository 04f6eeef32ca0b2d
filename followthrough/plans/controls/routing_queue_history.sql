WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ingested_at)), max(ingested_at), INTERVAL 1 HOUR)) AS at_hour
    FROM routing_hops
), messages AS (
    SELECT DISTINCT * FROM routing_hops WHERE skip_reason IS NULL
)
SELECT at_hour, count(routed_at) AS lagging, count(ingested_at) - count(routed_at) AS never_routed,
       date_diff('microsecond', min(ingested_at) FILTER (routed_at IS NOT NULL), at_hour) / 6e7 AS oldest_lag_minutes
FROM hours LEFT JOIN messages ON ingested_at <= at_hour AND at_hour < coalesce(routed_at, 'infinity')
GROUP BY at_hour
