-- uses: starting_ledger, merged_leads AS leads, merged_attempts AS outreach_attempts, outreach_ledger
SELECT lead_id,
       CASE WHEN was.attempts IS NULL THEN 'inserted'
            WHEN (was.attempts, was.flag_duplicate_journey, was.next_action_status)
                 = (now.attempts, now.flag_duplicate_journey, now.next_action_status) THEN 'unchanged'
            ELSE 'updated' END AS change_type,
       now.attempts, primary_outcome, sla_status, now.flag_duplicate_journey, critical_exception, next_expected_action,
       next_action_due_at, now.next_action_status, lifecycle_status_should_be, as_of
FROM outreach_ledger now LEFT JOIN starting_ledger was USING (lead_id)
