-- uses: keyed_leads, attempt_detail
SELECT lead_id,
       lead_id IN (SELECT lead_id FROM attempt_detail WHERE sms_without_consent) AS flag_consent_violation,
       lead_id IN (SELECT lead_id FROM attempt_detail WHERE after_connect) AS flag_contact_after_connect,
       lead_id IN (SELECT lead_id FROM attempt_detail WHERE outside_quiet_hours) AS flag_quiet_hours_risk,
       count(phone_e164) OVER (PARTITION BY phone_e164) > 1 AS flag_duplicate_journey,
       phone IS NOT NULL AND rank() OVER (PARTITION BY phone_e164 ORDER BY received_at) > 1 AS flag_repeat_lead,
       email IS NULL OR is_dialable IS NOT TRUE AS flag_unusable_contact
FROM keyed_leads
