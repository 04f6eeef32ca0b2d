-- uses: delivery_quarantine, streamed_attempts
WITH offered(lead_id, recorded_at, consent) AS (
    SELECT lead_id, received_at, consent_sms FROM leads
    UNION ALL
    SELECT lead_id, ingested_at, as_boolean FROM delivery_quarantine JOIN checked_fields USING (delivery_id)
    WHERE accepted AND column_name = 'consent_sms'
    UNION ALL
    SELECT lead_id, event_time, lead_info.consent_sms FROM lead_events WHERE kind = 'lead' AND lead_info IS NOT NULL
), records AS (
    FROM offered
    QUALIFY row_number() OVER (PARTITION BY lead_id, recorded_at ORDER BY coalesce(consent::INT, 0.5)) = 1
), texts AS (
    SELECT attempt_id, lead_id, attempted_at FROM outreach_attempts WHERE channel = 'sms'
    UNION ALL
    SELECT attempt_id, lead_id, attempted_at FROM streamed_attempts ANTI JOIN outreach_attempts USING (attempt_id)
    WHERE channel = 'sms'
)
SELECT attempt_id, texts.lead_id, attempted_at, recorded_at AS consent_recorded_at,
       CASE WHEN recorded_at IS NULL THEN 'no_record' WHEN consent THEN 'consented'
            WHEN consent IS NULL THEN 'not_captured'
            WHEN bool_or(consent) OVER (PARTITION BY attempt_id) THEN 'withdrawn' ELSE 'refused' END AS verdict
FROM texts LEFT JOIN records ON records.lead_id = texts.lead_id AND recorded_at <= attempted_at
QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY recorded_at DESC) = 1
