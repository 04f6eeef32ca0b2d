-- uses: past_leads AS leads, past_attempts AS outreach_attempts, cutoff_clock AS log_clock, outreach_ledger
SELECT lead_id, as_of, attempts, primary_outcome, sla_status, flag_duplicate_journey,
       next_expected_action, next_action_due_at, next_action_status, hours_overdue
FROM outreach_ledger
