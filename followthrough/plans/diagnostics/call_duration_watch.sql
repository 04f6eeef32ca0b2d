WITH placed AS (
    SELECT unnest(attempt_info) FROM (SELECT DISTINCT * FROM lead_events) WHERE kind = 'attempt'
)
SELECT agent_id, count(*) AS calls, count(*) FILTER (duration_seconds >= 0) AS timed_calls,
       avg(duration_seconds) FILTER (duration_seconds >= 0) AS avg_duration_seconds,
       count(*) FILTER (duration_seconds BETWEEN 0 AND 3) AS short_calls,
       count(*) FILTER (status = 'completed') / count(*) AS connect_share
FROM placed
WHERE channel = 'call' AND agent_id IS NOT NULL
GROUP BY agent_id
