-- uses: lead_progress, lead_zones
SELECT lead_id, phone_e164, lead_timezone, NOT is_dialable AS flag_invalid_phone,
       consent_sms IS NULL AS flag_consent_unknown, email IS NULL AS flag_missing_email,
       status = 'new' AND attempts > 0 AS flag_status_stale
FROM lead_progress JOIN lead_zones USING (lead_id)
