SELECT *,
       NOT starts_with(status, 'failed') AS is_touch,
       status = 'completed' AS is_connect,
       row_number() OVER (PARTITION BY lead_id ORDER BY attempted_at, attempt_id) AS attempt_number
FROM outreach_attempts
WHERE lead_id IN (SELECT lead_id FROM leads)
