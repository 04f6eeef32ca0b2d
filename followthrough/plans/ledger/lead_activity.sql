-- uses: ordered_attempts
SELECT lead_id,
       count(attempt_id) AS attempts,
       count(CASE WHEN is_touch THEN 1 END) AS reachable_attempts,
       count(CASE WHEN channel = 'call' THEN 1 END) AS calls,
       count(CASE WHEN channel = 'sms' THEN 1 END) AS texts,
       attempts - reachable_attempts AS failed_attempts,
       count(DISTINCT agent_id) AS agents,
       max(CASE WHEN attempt_number = 1 THEN agent_id END) AS agent_id,
       min(attempted_at) AS first_attempt_at,
       min(CASE WHEN is_touch THEN attempted_at END) AS first_touch_at,
       min(CASE WHEN is_connect THEN attempted_at END) AS first_connect_at,
       max(attempted_at) AS last_attempt_at
FROM leads LEFT JOIN ordered_attempts USING (lead_id)
GROUP BY lead_id
