-- uses: attempt_detail, lead_outcomes, action_deadlines
SELECT attempt_id, lead_id, attempt_number, attempted_at, channel, status, agent_id, minutes_since_received
FROM attempt_detail JOIN lead_outcomes USING (lead_id) JOIN action_deadlines USING (lead_id)
WHERE primary_outcome IN ('2. Dead-end', '3. Abandoned') AND next_action_status IN ('Overdue 1h+', 'Overdue 24h+')
