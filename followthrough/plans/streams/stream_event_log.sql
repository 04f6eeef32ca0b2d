SELECT DISTINCT event_id, kind, lead_id, event_time,
       CASE WHEN kind NOT IN ('lead', 'attempt') THEN 'unknown_kind'
            WHEN lead_id IS NULL THEN 'no_lead_id'
            WHEN if(kind = 'lead', lead_info IS NULL, attempt_info IS NULL) THEN 'no_payload'
            WHEN kind = 'attempt' AND attempt_info.status IS NULL THEN 'no_status' END AS parked_reason
FROM lead_events
WHERE kind <> 'heartbeat'
