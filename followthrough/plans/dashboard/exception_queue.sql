-- uses: outreach_ledger
SELECT lead_id, row_number() OVER (ORDER BY next_action_due_at, lead_id) AS queue_position,
       source, current_stage, critical_exception, what_happened, next_expected_action, next_action_due_at,
       hours_overdue, likely_investigation_area
FROM outreach_ledger
WHERE next_action_status IN ('Overdue', 'Overdue 1h+', 'Overdue 24h+')
