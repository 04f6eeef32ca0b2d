-- uses: streamed_attempts, merged_leads AS leads, lead_zones
WITH checks AS (
    SELECT attempt_id, lead_id, attempted_at,
           unnest(['sms_without_consent', 'call_without_consent', 'quiet_hours']) AS rule,
           unnest([channel = 'sms' AND consent_sms IS NOT TRUE, channel = 'call' AND consent_call IS NOT TRUE,
                   hour(timezone(lead_timezone, timezone('America/Chicago', attempted_at))) NOT BETWEEN 8 AND 20]) AS is_broken
    FROM streamed_attempts JOIN leads USING (lead_id) JOIN lead_zones USING (lead_id)
)
SELECT attempt_id AS event_id, rule, lead_id, attempted_at FROM checks WHERE is_broken
UNION ALL
SELECT attempt_id, 'unknown_lead', lead_id, attempted_at FROM streamed_attempts ANTI JOIN leads USING (lead_id)
