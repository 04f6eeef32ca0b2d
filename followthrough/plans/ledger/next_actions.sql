-- uses: lead_progress, lead_risk_flags, owed_actions
SELECT lead_id,
       CASE WHEN outcome <= 3 THEN owed_action
            WHEN flag_consent_violation THEN 'Stop texting: review consent capture'
            WHEN flag_contact_after_connect THEN 'Close out: already connected'
            WHEN flag_duplicate_journey THEN 'Suppress duplicate outreach, keep both opportunities'
            ELSE if(outcome = 4, 'None: cadence complete, no response', 'None: connected') END AS next_expected_action,
       coalesce(['No outreach', 'Consent violation', 'Unrecoverable contact path', 'Duplicate / over-contact'][
                    list_position([outcome = 1, flag_consent_violation, outcome = 2,
                                   flag_duplicate_journey OR flag_contact_after_connect], true)],
                'None') AS critical_exception,
       critical_exception <> 'None' AS is_critical_exception,
       CASE outcome WHEN 5 THEN 'connected' WHEN 4 THEN 'nurture'
            ELSE if(flag_repeat_lead, 'merged', 'needs_attention') END AS lifecycle_status_should_be
FROM lead_progress JOIN lead_risk_flags USING (lead_id) LEFT JOIN owed_actions USING (lead_id)
