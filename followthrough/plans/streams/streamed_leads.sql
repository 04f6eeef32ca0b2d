SELECT lead_id, event_time AS received_at, lead_info.*
FROM lead_events
WHERE kind = 'lead' AND lead_id IS NOT NULL AND lead_info IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY event_time, event_id) = 1
