-- uses: outreach_ledger, attempt_detail
SELECT lead_id, coalesce(attempt_number, 0) AS attempt_number,
       primary_outcome, flag_duplicate_journey, next_expected_action, next_action_status,
       attempt_id, attempted_at, channel, status, lead_local_hour, what_it_meant
FROM outreach_ledger LEFT JOIN attempt_detail USING (lead_id)
WHERE lead_id IN ('L-9517', 'L-9642', 'L-9733', 'L-9790', 'L-951')
