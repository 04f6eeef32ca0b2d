-- uses: lead_progress
WITH reported AS (
    SELECT phone_e164, min(attempted_at) AS known_since
    FROM outreach_attempts a JOIN lead_progress USING (lead_id)
    WHERE is_dialable AND channel = 'sms' AND a.status = 'failed_err30006_landline'
    GROUP BY phone_e164
)
SELECT phone_e164, known_since, count(*) AS leads, count(*) FILTER (received_at > known_since) AS later_leads,
       sum(if(received_at > known_since, texts, 0))::BIGINT AS avoidable_texts
FROM reported JOIN lead_progress USING (phone_e164)
GROUP BY phone_e164, known_since
