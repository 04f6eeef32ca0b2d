-- uses: lead_progress
SELECT source, count(*) AS leads_received, count(first_attempt_at) AS leads_worked, sum(attempts)::BIGINT AS attempts_logged,
       count(*) FILTER (outcome = 1) AS untouched, count(*) FILTER (outcome = 2) AS dead_end,
       count(*) FILTER (outcome = 3) AS abandoned, count(*) FILTER (outcome = 4) AS exhausted,
       count(*) FILTER (outcome = 5) AS connected
FROM lead_progress
GROUP BY source
