SELECT date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (kind = 'lead') AS leads, count(*) FILTER (kind = 'attempt') AS attempts,
       count(*) FILTER (kind = 'attempt' AND starts_with(attempt_info.status, 'failed')) AS failed_attempts,
       count(*) FILTER (kind = 'attempt' AND attempt_info.status = 'completed') AS connects,
       count(*) FILTER (published_at > event_time + INTERVAL 15 MINUTE) AS late_events,
       max(date_diff('microsecond', event_time, published_at)) / 1e6 AS max_lag_seconds
FROM (SELECT DISTINCT * FROM lead_events)
WHERE kind IN ('lead', 'attempt')
GROUP BY hour_start
