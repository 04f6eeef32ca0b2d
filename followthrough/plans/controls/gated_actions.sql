-- uses: owed_actions, keyed_leads, lead_zones
WITH pending AS (
    SELECT *, if(owed_action = 'Send the follow-up text', 'sms', 'call') AS channel,
           CASE WHEN NOT is_dialable THEN 'invalid_phone'
                WHEN channel = 'call' AND NOT consent_call THEN 'no_call_consent' END AS skip_reason,
           timezone(lead_timezone, timezone('America/Chicago', due_at)) AS due_locally,
           due_locally::DATE + to_hours(if(hour(due_locally) < 8, 8, 32)) AS opening
    FROM owed_actions JOIN keyed_leads USING (lead_id) JOIN lead_zones USING (lead_id)
)
SELECT lead_id, channel, due_at AS next_action_due_at,
       CASE WHEN skip_reason IS NOT NULL THEN NULL WHEN hour(due_locally) BETWEEN 8 AND 20 THEN due_at
            ELSE timezone('America/Chicago', timezone(lead_timezone, opening)) END AS allowed_at,
       skip_reason
FROM pending
