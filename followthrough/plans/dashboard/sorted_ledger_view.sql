-- uses: outreach_ledger
SELECT lead_id, row_number() OVER (ORDER BY sla_status, source, lead_id) AS sort_position,
       source, expected_cadence, what_happened, sla_status, next_action_status, hours_overdue, next_expected_action,
       likely_investigation_area, crm_status_today, lifecycle_status_should_be
FROM outreach_ledger
