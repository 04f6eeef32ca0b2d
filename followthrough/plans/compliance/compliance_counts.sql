-- uses: attempt_detail
WITH checks AS (
    SELECT source, lead_id,
           unnest(['sms_consent_refused', 'sms_consent_unknown', 'quiet_hours', 'overnight', 'outside_ops_hours']) AS rule,
           unnest([channel = 'sms' AND NOT consent_sms, channel = 'sms' AND consent_sms IS NULL,
                   outside_quiet_hours, lead_local_hour < 6, is_outside_ops_hours]) AS is_broken
    FROM attempt_detail JOIN leads USING (lead_id)
)
SELECT source, rule, count(*) AS attempts, count(DISTINCT lead_id) AS leads FROM checks WHERE is_broken GROUP BY source, rule
