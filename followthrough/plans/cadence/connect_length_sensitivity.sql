-- uses: streamed_leads
WITH connects AS (
    SELECT lead_id, attempt_info.duration_seconds AS seconds, true AS has_connect
    FROM lead_events
    WHERE kind = 'attempt' AND attempt_info.status = 'completed'
), cases AS (
    SELECT *, unnest([0, 10, 30, 60]) AS min_seconds FROM streamed_leads LEFT JOIN connects USING (lead_id)
)
SELECT min_seconds, count(DISTINCT lead_id) AS leads,
       count(DISTINCT lead_id) FILTER (has_connect AND (seconds BETWEEN 0 AND min_seconds - 1) IS NOT TRUE) AS connected,
       count(DISTINCT lead_id) FILTER (has_connect) - connected AS too_short,
       connected / count(DISTINCT lead_id) AS connect_rate
FROM cases
GROUP BY min_seconds
UNION ALL
SELECT unnest([0, 10, 30, 60]), 0, 0, 0, NULL WHERE NOT EXISTS (FROM streamed_leads)
