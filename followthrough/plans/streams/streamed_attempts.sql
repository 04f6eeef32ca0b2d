SELECT DISTINCT event_id AS attempt_id, lead_id, attempt_info.channel, event_time AS attempted_at,
       attempt_info.status, attempt_info.agent_id
FROM lead_events
WHERE kind = 'attempt' AND lead_id IS NOT NULL AND attempt_info.status IS NOT NULL
