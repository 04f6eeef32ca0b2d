-- uses: lead_activity, lead_journeys, lead_outcomes, first_touch_sla, lead_risk_flags, action_deadlines, next_actions
SELECT lead_id, source, received_at, received_at::DATE AS received_date, lead_type, property_zip,
       status AS crm_status_today,
       if(consent_sms IS NULL, 'Not captured', if(consent_sms, 'Yes', 'No')) AS sms_consent,
       lead_activity.* EXCLUDE (lead_id),
       what_happened, expected_touches, expected_cadence, minutes_to_first_touch, lead_age_hours,
       lead_risk_flags.* EXCLUDE (lead_id),
       as_of, sla_minutes, current_stage, primary_outcome, sla_status, first_touch_bucket, next_action_due_at,
       outcome_group, handling_success, cadence_eligible, cadence_complete, flag_late_first_touch,
       next_expected_action, next_action_status, hours_overdue, critical_exception, is_critical_exception,
       likely_investigation_area, lifecycle_status_should_be
FROM leads
JOIN lead_activity USING (lead_id)
JOIN lead_journeys USING (lead_id)
JOIN lead_outcomes USING (lead_id)
JOIN first_touch_sla USING (lead_id)
JOIN lead_risk_flags USING (lead_id)
JOIN action_deadlines USING (lead_id)
JOIN next_actions USING (lead_id)
