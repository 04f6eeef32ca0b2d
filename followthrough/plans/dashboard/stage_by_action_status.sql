-- uses: lead_outcomes, action_deadlines
SELECT current_stage, count(*) AS leads,
       count(*) FILTER (next_action_status = 'Complete') AS complete,
       count(*) FILTER (next_action_status = 'Not yet due') AS not_yet_due,
       count(*) FILTER (next_action_status = 'Overdue') AS overdue,
       count(*) FILTER (next_action_status = 'Overdue 1h+') AS overdue_1h,
       count(*) FILTER (next_action_status = 'Overdue 24h+') AS overdue_24h
FROM lead_outcomes JOIN action_deadlines USING (lead_id)
GROUP BY current_stage
