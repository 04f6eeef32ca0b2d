-- uses: ordered_attempts, lead_progress
SELECT a.agent_id, count(*) AS attempts, count(DISTINCT lead_id) AS leads_attempted,
       count(*) FILTER (attempt_number = 1) AS leads_owned,
       count(*) FILTER (attempt_number = 1 AND outcome = 5) AS connected,
       count(*) FILTER (attempt_number = 1 AND outcome = 3) AS abandoned
FROM ordered_attempts a JOIN lead_progress USING (lead_id)
GROUP BY a.agent_id
