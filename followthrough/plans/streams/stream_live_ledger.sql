-- uses: streamed_leads AS leads, streamed_attempts AS outreach_attempts, stream_clock AS log_clock, outreach_ledger
SELECT lead_id, source, received_at, attempts, reachable_attempts, primary_outcome, sla_status, flag_duplicate_journey,
       critical_exception, next_expected_action, next_action_due_at, next_action_status, as_of
FROM outreach_ledger
